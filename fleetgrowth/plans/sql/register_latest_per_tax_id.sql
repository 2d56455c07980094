SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY updated_at DESC, legal_name ASC, status ASC) AS rn
  FROM company_register WHERE tax_id IS NOT NULL
) WHERE rn = 1
