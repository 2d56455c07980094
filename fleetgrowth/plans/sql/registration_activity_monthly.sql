WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY registration_sk ORDER BY version_start DESC) AS rn FROM registrations
  ) WHERE rn = 1
)
SELECT CAST(date_trunc('month', last_transaction_date) AS DATE) AS month, status,
       count(*) AS registrations, count(DISTINCT customer_sk) AS customers
FROM cur
GROUP BY ALL
