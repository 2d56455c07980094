SELECT v.*, r.revenue
FROM fuel_volume v
LEFT JOIN (
  SELECT registration_sk, reference_date, sum(revenue_total) AS revenue FROM fuel_revenue GROUP BY ALL
) r ON r.registration_sk = v.registration_sk AND r.reference_date = v.reference_date
