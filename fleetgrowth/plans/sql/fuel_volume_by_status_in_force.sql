WITH facts AS (SELECT * FROM fuel_volume WHERE fuel_type <> 'Others')
SELECT f.reference_date, s.status, count(DISTINCT f.registration_sk) AS registrations, sum(f.volume) AS volume, sum(f.liters) AS liters
FROM facts f LEFT JOIN LATERAL (
  SELECT status FROM registrations r
  WHERE r.registration_sk = f.registration_sk AND r.version_start < date_trunc('month', f.reference_date) + INTERVAL 1 MONTH
  ORDER BY version_start DESC LIMIT 1
) s ON TRUE GROUP BY ALL
