SELECT registration_sk, sum(volume) AS volume, sum(liters) AS liters FROM fuel_volume GROUP BY ALL
