WITH l AS (
  SELECT tax_id AS raw_tax_id, lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') AS tax_id FROM tax_id_list
),
cc AS (
  SELECT tax_id, count(*) AS n FROM fleet_customers GROUP BY tax_id
),
rc AS (
  SELECT c.tax_id, count(DISTINCT r.registration_sk) AS n
  FROM fleet_customers c JOIN registrations r ON r.customer_sk = c.customer_sk
  GROUP BY c.tax_id
),
reg AS (
  SELECT tax_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY updated_at DESC, legal_name ASC, status ASC) AS rn
    FROM company_register WHERE tax_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT l.raw_tax_id, l.tax_id,
       coalesce(cc.n, 0) AS customers,
       coalesce(rc.n, 0) AS registrations,
       reg.tax_id IS NOT NULL AS in_register,
       reg.status AS register_status
FROM l
LEFT JOIN cc ON cc.tax_id = l.tax_id
LEFT JOIN rc ON rc.tax_id = l.tax_id
LEFT JOIN reg ON reg.tax_id = l.tax_id
