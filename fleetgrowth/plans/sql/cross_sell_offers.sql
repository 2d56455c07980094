WITH current_registrations AS (
  SELECT registration_sk, (array_agg(customer_sk ORDER BY version_start DESC))[1] AS customer_sk
  FROM registrations GROUP BY 1
),
known AS (SELECT DISTINCT tax_id FROM fleet_customers WHERE tax_id IS NOT NULL),
used AS (
  SELECT DISTINCT c.tax_id, x.line FROM fleet_customers c JOIN current_registrations r ON r.customer_sk = c.customer_sk
  JOIN (SELECT registration_sk, product_name AS line FROM fuel_revenue UNION SELECT registration_sk, 'Freight' FROM freight_daily) x ON x.registration_sk = r.registration_sk
  WHERE c.tax_id IS NOT NULL
  UNION
  SELECT k.tax_id, 'Card' FROM known k JOIN billing_codes b ON b.account.tax_id = k.tax_id
  WHERE b.contract_no IN (SELECT contract_no FROM card_authorizations WHERE txn_type = 'PURCHASE')
),
shares AS (
  SELECT q.line AS q, p.line AS p, count(DISTINCT b.tax_id)::DOUBLE / count(DISTINCT p.tax_id) AS share
  FROM (SELECT DISTINCT line FROM used) q JOIN used p ON p.line <> q.line LEFT JOIN used b ON b.tax_id = p.tax_id AND b.line = q.line GROUP BY ALL
)
SELECT tax_id, q AS offer, p AS because_of, share AS score FROM (
  SELECT u.tax_id, s.*, row_number() OVER (PARTITION BY u.tax_id ORDER BY share DESC, q, p) AS rn
  FROM used u JOIN shares s ON s.p = u.line WHERE NOT EXISTS (SELECT 1 FROM used o WHERE o.tax_id = u.tax_id AND o.line = s.q)
) WHERE rn = 1
