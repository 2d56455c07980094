SELECT * FROM fuel_revenue WHERE reference_date >= DATE '2024-09-01'
