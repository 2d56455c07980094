SELECT registration_sk, reference_date, max(revenue_total) AS max_revenue
FROM fuel_revenue GROUP BY ALL
