WITH v AS (
  SELECT registration_sk, reference_date, sum(volume) AS volume, sum(liters) AS liters
  FROM fuel_volume WHERE fuel_type IS NOT NULL AND fuel_type <> 'Others'
  GROUP BY ALL
),
r AS (
  SELECT registration_sk, reference_date, sum(revenue_total) AS revenue
  FROM fuel_revenue GROUP BY ALL
)
SELECT coalesce(v.registration_sk, r.registration_sk) AS registration_sk,
       coalesce(v.reference_date, r.reference_date) AS reference_date,
       v.volume, v.liters, r.revenue
FROM v FULL OUTER JOIN r ON r.registration_sk = v.registration_sk AND r.reference_date = v.reference_date
