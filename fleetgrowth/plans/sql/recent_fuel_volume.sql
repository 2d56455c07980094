SELECT * FROM fuel_volume
WHERE reference_date >= DATE '2024-09-01' AND fuel_type IS NOT NULL AND fuel_type <> 'Others'
ORDER BY reference_date DESC
