WITH current_registrations AS (
  SELECT registration_sk, (array_agg(customer_sk ORDER BY version_start DESC))[1] AS customer_sk
  FROM registrations GROUP BY 1
),
facts AS (
  SELECT registration_sk, reference_date AS at, volume, liters, NULL AS freight_value, NULL AS emission_amount, NULL AS revenue
  FROM fuel_volume WHERE fuel_type <> 'Others'
  UNION ALL SELECT registration_sk, issue_date, NULL, NULL, freight_value, emission_amount, NULL FROM freight_daily
  UNION ALL SELECT registration_sk, reference_date, NULL, NULL, NULL, NULL, revenue_total FROM fuel_revenue
)
SELECT r.customer_sk, any_value(c.tax_id) AS tax_id, date_trunc('month', f.at)::DATE AS month, sum(volume) AS volume, sum(liters) AS liters,
       sum(freight_value) AS freight_value, sum(emission_amount) AS emission_amount, sum(revenue) AS revenue
FROM facts f LEFT JOIN current_registrations r USING (registration_sk) LEFT JOIN fleet_customers c ON c.customer_sk = r.customer_sk
GROUP BY r.customer_sk, date_trunc('month', f.at)::DATE
