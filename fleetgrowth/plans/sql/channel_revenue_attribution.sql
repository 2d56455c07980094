WITH t AS (
  SELECT contract_no,
         CAST(year(authorized_at) AS INTEGER) AS year,
         CAST(month(authorized_at) AS INTEGER) AS month,
         sum(CASE WHEN txn_type = 'PURCHASE' THEN amount ELSE 0 END)
       + sum(CASE WHEN txn_type = 'BILL_PAYMENT' THEN amount ELSE 0 END)
       - sum(CASE WHEN txn_type = 'BILL_PAYMENT_REVERSAL' THEN amount ELSE 0 END) AS authorized,
         sum(CASE WHEN txn_type = 'PURCHASE' AND network = 'NET_A' THEN amount ELSE 0 END) * 0.0076 AS network_fee
  FROM card_authorizations
  GROUP BY ALL
),
f AS (
  SELECT contract_no,
         CAST(year(paid_at) AS INTEGER) AS year,
         CAST(month(paid_at) AS INTEGER) AS month,
         sum(amount) AS topup,
         coalesce(sum(commission), 0) + coalesce(sum(fees), 0) AS client_revenue
  FROM topup_invoices
  WHERE paid_at IS NOT NULL
  GROUP BY ALL
),
kept AS (
  SELECT * FROM cobrand_transactions
  WHERE status_code = 2 AND issuer_code = 20 AND transacted_at >= TIMESTAMP '2023-09-01 00:00:00'
),
lines AS (
  SELECT card_no, transacted_at, amount, i.commission AS commission
  FROM (SELECT *, unnest(installments) AS i FROM kept WHERE len(installments) > 0)
  UNION ALL
  SELECT card_no, transacted_at, amount, NULL FROM kept WHERE installments IS NULL OR len(installments) = 0
),
owners AS (
  SELECT DISTINCT contract_no, card_no FROM (SELECT contract_no, unnest(cards).card_no AS card_no FROM card_contracts)
),
c AS (
  SELECT o.contract_no,
         CAST(year(l.transacted_at) AS INTEGER) AS year,
         CAST(month(l.transacted_at) AS INTEGER) AS month,
         sum(l.amount) AS cobrand_amount,
         sum(l.commission) AS cobrand_commission
  FROM lines l JOIN owners o ON o.card_no = l.card_no
  GROUP BY ALL
),
ledger AS (
  SELECT coalesce(t.contract_no, f.contract_no) AS contract_no,
         coalesce(t.year, f.year, c.year) AS year,
         coalesce(t.month, f.month, c.month) AS month,
         coalesce(t.authorized, 0) AS authorized,
         coalesce(f.topup, 0) AS topup,
         coalesce(f.client_revenue, 0) AS client_revenue,
         coalesce(t.network_fee, 0) AS network_fee,
         coalesce(c.cobrand_commission, 0) AS cobrand_commission,
         coalesce(t.network_fee, 0) + coalesce(c.cobrand_commission, 0) AS network_revenue
  FROM t
  FULL OUTER JOIN f ON t.contract_no = f.contract_no AND t.year = f.year AND t.month = f.month
  FULL OUTER JOIN c ON c.contract_no = t.contract_no AND c.year = t.year AND c.month = t.month
),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_no ORDER BY created_at DESC, billing_id DESC, modified_at DESC) AS rn
    FROM billing_codes WHERE contract_no IS NOT NULL
  ) WHERE rn = 1
),
channels AS (
  SELECT contract_no, CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
         WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
         WHEN origin_name = 'store-ref' THEN 'store_abandonment'
         ELSE lead_source END AS channel FROM newest
),
revenue AS (
  SELECT n.account.tax_id AS tax_id, sum(l.client_revenue + l.network_revenue)::DOUBLE AS revenue
  FROM ledger l JOIN newest n ON n.contract_no = l.contract_no
  WHERE l.contract_no IN (SELECT contract_no FROM card_contracts) GROUP BY 1
),
won AS (
  SELECT tax_id, channel, created_at FROM (
    SELECT account.tax_id AS tax_id, CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
         WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
         WHEN origin_name = 'store-ref' THEN 'store_abandonment'
         ELSE lead_source END AS channel, created_at,
           row_number() OVER (PARTITION BY account.tax_id ORDER BY created_at, billing_id, modified_at DESC) AS rn
    FROM billing_codes WHERE account.tax_id IS NOT NULL
  ) WHERE rn = 1
),
contacts AS (
  SELECT tax_id, CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
         WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
         WHEN origin_name = 'store-ref' THEN 'store_abandonment'
         ELSE lead_source END AS channel, created_at FROM leads
  UNION ALL
  SELECT CASE WHEN length(regexp_replace(tax_id_masked, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
              THEN lpad(regexp_replace(tax_id_masked, '[^0-9]', '', 'g'), 14, '0') END, CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
         WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
         WHEN origin_name = 'store-ref' THEN 'store_abandonment'
         ELSE lead_source END, created_at FROM opportunities
),
touches AS (
  SELECT tax_id, channel, created_at, 1 AS last FROM won
  UNION ALL
  SELECT c.tax_id, c.channel, c.created_at, 0 FROM contacts c JOIN won w ON w.tax_id = c.tax_id AND c.created_at < w.created_at
),
rated AS (
  SELECT t.*, coalesce(r.revenue, 0) AS revenue, count(*) OVER (PARTITION BY tax_id) AS n,
         (created_at = min(created_at) OVER (PARTITION BY tax_id))::INTEGER AS first
  FROM touches t LEFT JOIN revenue r USING (tax_id)
),
shared AS (SELECT *, sum(first) OVER (PARTITION BY tax_id) AS firsts FROM rated)
SELECT channel, count(DISTINCT tax_id) AS companies, sum(revenue * first / firsts) AS first_touch_revenue,
       sum(revenue * last) AS last_touch_revenue, sum(revenue / n) AS linear_revenue
FROM shared GROUP BY channel
