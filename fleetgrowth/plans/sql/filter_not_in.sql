SELECT * FROM fuel_volume WHERE fuel_type NOT IN ('Others')
