SELECT * FROM fuel_volume ORDER BY reference_date DESC
