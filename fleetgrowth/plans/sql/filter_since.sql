SELECT * FROM fuel_revenue WHERE reference_date >= DATE '2023-07-01'
