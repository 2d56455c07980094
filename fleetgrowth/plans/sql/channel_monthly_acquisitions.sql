WITH r AS (
  SELECT * FROM billing_codes
  WHERE created_at >= TIMESTAMP '2023-07-01 00:00:00'
    AND account.tax_id IS NOT NULL AND account.tax_id <> '12345679000131'
    AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref')
         OR coupon = 'refapp' OR billing_code IN ('1000033', '1000039'))
    AND billing_id <> 'a0F00000000035QAA'
),
j AS (
  SELECT r.*, r.account.tax_id AS account_tax_id, r.account.legal_name AS account_name,
         cr.activity_code, cr.size_code
  FROM r LEFT JOIN company_register cr ON cr.tax_id = r.account.tax_id
),
rb AS (
  SELECT billing_id, created_at, activated_on, last_transaction_on,
       CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
              WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
              WHEN origin_name = 'store-ref' THEN 'store_abandonment'
              ELSE lead_source END AS channel,
       CASE WHEN lead_source = 'Referral' THEN origin_name
              WHEN lead_source = 'Online Sales' THEN utm_campaign
              WHEN origin_name = 'store-ref' THEN utm_campaign END AS campaign,
       billing_code,
       CASE WHEN product_profile IS NULL OR product_profile = '' THEN product_record_type ELSE product_profile END AS product_profile,
       account_tax_id AS tax_id, account_name AS legal_name, status, activity_code, size_code,
       CASE WHEN size_code = 'Micro' AND ((length(left(account_name, 2)) > 0 AND regexp_full_match(left(account_name, 2), '[0-9]+')) OR (length(right(account_name, 2)) > 0 AND regexp_full_match(right(account_name, 2), '[0-9]+'))) THEN 'MEI' ELSE 'não MEI' END AS sole_trader_flag,
       CASE WHEN size_code = 'Micro' THEN CASE WHEN CASE WHEN size_code = 'Micro' AND ((length(left(account_name, 2)) > 0 AND regexp_full_match(left(account_name, 2), '[0-9]+')) OR (length(right(account_name, 2)) > 0 AND regexp_full_match(right(account_name, 2), '[0-9]+'))) THEN 'MEI' ELSE 'não MEI' END = 'MEI' THEN 'MEI' ELSE 'ME' END ELSE size_code END AS final_size,
       lead_source, origin_name, coupon,
       coalesce(cards_embossed, cards_generated) AS cards_embossed,
       cards_active, cards_active_month, utm_campaign, utm_content, utm_medium
FROM j
),
m AS (
  SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM rb
),
a AS (
  SELECT channel, month, count(DISTINCT billing_id) AS billing_codes, count(DISTINCT tax_id) AS companies
  FROM m GROUP BY ALL
),
b AS (
  SELECT channel, month, sum(largest) AS active_cards
  FROM (SELECT channel, month, billing_id, max(cards_active) AS largest FROM m GROUP BY ALL)
  GROUP BY ALL
)
SELECT a.channel, a.month, a.billing_codes, a.companies, CAST(b.active_cards AS BIGINT) AS active_cards
FROM a JOIN b ON a.channel IS NOT DISTINCT FROM b.channel AND a.month = b.month
