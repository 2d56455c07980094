SELECT * FROM fuel_revenue WHERE product_name IN ('Fuel', 'Tolls')
