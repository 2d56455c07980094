SELECT registration_sk, reference_date, sum(volume) AS volume, sum(liters) AS liters
FROM fuel_volume
WHERE fuel_type NOT IN ('Others') AND reference_date >= DATE '2023-07-01'
GROUP BY ALL
