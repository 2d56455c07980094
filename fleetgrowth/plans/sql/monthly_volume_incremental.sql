SELECT registration_sk, reference_date,
       sum(volume) AS volume, sum(liters) AS liters, count(*) AS load_rows
FROM fuel_volume
GROUP BY ALL
