SELECT r.billing_code, f.reference_date, f.product_name, f.revenue_total, f.revenue_merchant, f.revenue_client
FROM fuel_revenue f LEFT JOIN registrations r ON r.registration_sk = f.registration_sk
WHERE f.product_name = 'Fuel' AND f.reference_date >= DATE '2023-07-01'
