WITH companies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY updated_at DESC, legal_name, status) AS rn FROM company_register WHERE tax_id IS NOT NULL
  ) WHERE rn = 1 AND status = 'Active'
)
SELECT state, activity_code, count(*) AS companies, count(*) FILTER (tax_id IN (SELECT tax_id FROM fleet_customers WHERE tax_id IS NOT NULL)) AS customers,
       count(*) FILTER (tax_id IN (SELECT tax_id FROM fleet_customers WHERE tax_id IS NOT NULL)) / count(*) AS penetration
FROM companies GROUP BY ALL
