WITH known AS (
  SELECT DISTINCT registration_sk FROM registrations
),
v AS (
  SELECT f.*, k.registration_sk IS NOT NULL AS is_known
  FROM fuel_volume f LEFT JOIN known k ON k.registration_sk = f.registration_sk
),
d AS (
  SELECT reference_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM fuel_volume) GROUP BY reference_date
)
SELECT v.reference_date,
       count(*) AS rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE fuel_type IS NULL) AS null_fuel_type,
       count(*) FILTER (WHERE NOT is_known) AS unmatched_registration,
       count(*) FILTER (WHERE volume < 0) AS negative_volume,
       count(*) FILTER (WHERE volume IS NULL OR liters IS NULL) AS missing_amount,
       count(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', v.reference_date) + INTERVAL 2 MONTH AS TIMESTAMP)) AS late_loads
FROM v JOIN d ON d.reference_date = v.reference_date
GROUP BY v.reference_date
