SELECT registration_sk, reference_date, round(sum(liters), 2) AS liters
FROM fuel_volume GROUP BY ALL
