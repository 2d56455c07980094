WITH p AS (
  SELECT b.*, cr.share_capital, cr.size_code, cr.activity_code, cr.state, cr.activity_start_date,
         cr.updated_at, cr.legal_name AS register_name, cr.status AS register_status
  FROM billing_codes b LEFT JOIN company_register cr ON cr.tax_id = b.account.tax_id
  WHERE b.contract_no IN (SELECT contract_no FROM card_contracts)
),
k AS (
  SELECT *, row_number() OVER (
    PARTITION BY contract_no
    ORDER BY created_at DESC, billing_id DESC, modified_at DESC, updated_at DESC, register_name, register_status
  ) AS row_num
  FROM p
)
SELECT billing_id, billing_code, contract_no,
       account.tax_id_masked AS tax_id_masked, account.tax_id AS tax_id, account.legal_name AS legal_name,
       business_unit, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       lead_source, origin_name, CASE WHEN contains(lead_source, 'Online Sales') OR contains(lead_source, 'store') THEN 'OLS' ELSE 'OUTRO' END AS online_flag,
       sales_structure, relationship_structure, activated_on, migrated_on, status,
       cards_embossed, cards_active, product_profile, days_idle,
       consultant.user_id AS consultant_id, share_capital, size_code,
       CASE WHEN size_code = 'Micro' AND ((length(left(account.legal_name, 2)) > 0 AND regexp_full_match(left(account.legal_name, 2), '[0-9]+')) OR (length(right(account.legal_name, 2)) > 0 AND regexp_full_match(right(account.legal_name, 2), '[0-9]+'))) THEN 'MEI' ELSE 'não MEI' END AS sole_trader_flag,
       CASE WHEN size_code = 'Micro' THEN CASE WHEN CASE WHEN size_code = 'Micro' AND ((length(left(account.legal_name, 2)) > 0 AND regexp_full_match(left(account.legal_name, 2), '[0-9]+')) OR (length(right(account.legal_name, 2)) > 0 AND regexp_full_match(right(account.legal_name, 2), '[0-9]+'))) THEN 'MEI' ELSE 'não MEI' END = 'MEI' THEN 'MEI' ELSE 'ME' END ELSE size_code END AS final_size,
       activity_code, state, activity_start_date, consultant.name AS consultant_name,
       CAST(row_num AS INTEGER) AS row_num
FROM k
WHERE row_num = 1
ORDER BY contract_no
