SELECT DISTINCT * FROM fuel_volume
