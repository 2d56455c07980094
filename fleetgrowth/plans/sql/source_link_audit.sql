WITH met AS (
  SELECT 'fuel_volume.registration_sk' AS child, 'registrations.registration_sk' AS parent, k, (SELECT count(*) FROM (SELECT registration_sk::VARCHAR AS k FROM registrations) p WHERE p.k = c.k) AS parents FROM (SELECT registration_sk::VARCHAR AS k FROM fuel_volume) c
  UNION ALL
  SELECT 'fuel_revenue.registration_sk' AS child, 'registrations.registration_sk' AS parent, k, (SELECT count(*) FROM (SELECT registration_sk::VARCHAR AS k FROM registrations) p WHERE p.k = c.k) AS parents FROM (SELECT registration_sk::VARCHAR AS k FROM fuel_revenue) c
  UNION ALL
  SELECT 'freight_daily.registration_sk' AS child, 'registrations.registration_sk' AS parent, k, (SELECT count(*) FROM (SELECT registration_sk::VARCHAR AS k FROM registrations) p WHERE p.k = c.k) AS parents FROM (SELECT registration_sk::VARCHAR AS k FROM freight_daily) c
  UNION ALL
  SELECT 'registrations.customer_sk' AS child, 'fleet_customers.customer_sk' AS parent, k, (SELECT count(*) FROM (SELECT customer_sk::VARCHAR AS k FROM fleet_customers) p WHERE p.k = c.k) AS parents FROM (SELECT customer_sk::VARCHAR AS k FROM registrations) c
  UNION ALL
  SELECT 'registrations.billing_code' AS child, 'billing_codes.billing_code' AS parent, k, (SELECT count(*) FROM (SELECT billing_code::VARCHAR AS k FROM billing_codes) p WHERE p.k = c.k) AS parents FROM (SELECT billing_code::VARCHAR AS k FROM registrations) c
  UNION ALL
  SELECT 'card_authorizations.contract_no' AS child, 'card_contracts.contract_no' AS parent, k, (SELECT count(*) FROM (SELECT contract_no::VARCHAR AS k FROM card_contracts) p WHERE p.k = c.k) AS parents FROM (SELECT contract_no::VARCHAR AS k FROM card_authorizations) c
  UNION ALL
  SELECT 'topup_invoices.contract_no' AS child, 'card_contracts.contract_no' AS parent, k, (SELECT count(*) FROM (SELECT contract_no::VARCHAR AS k FROM card_contracts) p WHERE p.k = c.k) AS parents FROM (SELECT contract_no::VARCHAR AS k FROM topup_invoices) c
  UNION ALL
  SELECT 'billing_codes.contract_no' AS child, 'card_contracts.contract_no' AS parent, k, (SELECT count(*) FROM (SELECT contract_no::VARCHAR AS k FROM card_contracts) p WHERE p.k = c.k) AS parents FROM (SELECT contract_no::VARCHAR AS k FROM billing_codes) c
  UNION ALL
  SELECT 'cobrand_transactions.card_no' AS child, 'card_contracts.cards.card_no' AS parent, k, (SELECT count(*) FROM (SELECT unnest(cards).card_no::VARCHAR AS k FROM card_contracts) p WHERE p.k = c.k) AS parents FROM (SELECT card_no::VARCHAR AS k FROM cobrand_transactions) c
  UNION ALL
  SELECT 'billing_codes.account.tax_id' AS child, 'company_register.tax_id' AS parent, k, (SELECT count(*) FROM (SELECT tax_id::VARCHAR AS k FROM company_register) p WHERE p.k = c.k) AS parents FROM (SELECT account.tax_id::VARCHAR AS k FROM billing_codes) c
  UNION ALL
  SELECT 'leads.tax_id' AS child, 'company_register.tax_id' AS parent, k, (SELECT count(*) FROM (SELECT tax_id::VARCHAR AS k FROM company_register) p WHERE p.k = c.k) AS parents FROM (SELECT tax_id::VARCHAR AS k FROM leads) c
)
SELECT child, parent, count(*) AS child_rows, count(*) FILTER (k IS NULL) AS null_rows, count(*) FILTER (k IS NOT NULL AND parents = 0) AS unmatched_rows,
       count(DISTINCT k) FILTER (parents = 0) AS unmatched_keys, count(*) FILTER (parents > 1) AS multiplied_rows
FROM met GROUP BY child, parent
