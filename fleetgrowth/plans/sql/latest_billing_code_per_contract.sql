SELECT contract_no, billing_id, billing_code, created_at, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_no ORDER BY created_at DESC, billing_id DESC, modified_at DESC) AS rn
  FROM billing_codes WHERE contract_no IS NOT NULL
) WHERE rn = 1
