WITH codes AS (
  SELECT *, account.tax_id AS tax_id FROM billing_codes
  WHERE created_at >= TIMESTAMP '2023-07-01' AND account.tax_id <> '12345679000131'
    AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref') OR coupon = 'refapp' OR billing_code IN ('1000033', '1000039'))
),
dated AS (
  SELECT tax_id, 4 AS stage, created_at AS ts FROM leads
  WHERE created_at >= TIMESTAMP '2023-07-01' AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref'))
  UNION ALL
  SELECT CASE WHEN length(regexp_replace(tax_id_masked, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
              THEN lpad(regexp_replace(tax_id_masked, '[^0-9]', '', 'g'), 14, '0') END, 3, created_at FROM opportunities
  WHERE (created_at >= TIMESTAMP '2023-09-01' AND lead_source = 'Referral') OR contains(origin_name, 'refapp') OR contains(origin_name, 'store-ref')
     OR coupon = 'refapp' OR opportunity_id IN ('O3', 'O4')
  UNION ALL
  SELECT tax_id, 2, created_at FROM codes
  UNION ALL
  SELECT c.tax_id, 1, a.authorized_at FROM codes c JOIN card_authorizations a ON a.contract_no = c.contract_no AND a.txn_type = 'PURCHASE'
)
SELECT tax_id, min(ts) FILTER (stage = 4) AS first_lead_at, min(ts) FILTER (stage = 3) AS first_opportunity_at, min(ts) FILTER (stage = 2) AS first_code_at,
       min(ts) FILTER (stage = 1) AS first_purchase_at, ['purchase', 'billing_code', 'opportunity', 'lead'][min(stage)] AS furthest_stage
FROM dated WHERE tax_id IS NOT NULL GROUP BY tax_id
