SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY modified_at DESC) AS rn
  FROM billing_codes WHERE TRUE
) WHERE rn = 1
