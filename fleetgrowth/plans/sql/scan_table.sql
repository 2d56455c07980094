SELECT * FROM fuel_volume
