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
bought AS (
  SELECT DISTINCT contract_no, date_trunc('month', authorized_at)::DATE AS m FROM card_authorizations
  WHERE txn_type = 'PURCHASE' AND contract_no IN (SELECT contract_no FROM card_contracts)
),
members AS (
  SELECT b.contract_no, min(b.m) AS cohort_month, any_value(ch.channel) AS channel
  FROM bought b LEFT JOIN channels ch ON ch.contract_no = b.contract_no GROUP BY 1
),
grid AS (
  SELECT channel, cohort_month, contracts, unnest(range(0, datediff('month', cohort_month, (SELECT max(m) FROM bought)) + 1))::INTEGER AS months_since
  FROM (SELECT channel, cohort_month, count(*) AS contracts FROM members GROUP BY ALL)
),
activity AS (
  SELECT channel, cohort_month, datediff('month', cohort_month, m) AS k, count(*) AS n FROM bought JOIN members USING (contract_no) GROUP BY ALL
),
money AS (
  SELECT channel, cohort_month, datediff('month', cohort_month, make_date(year, month, 1)) AS k, sum(client_revenue + network_revenue) AS r
  FROM ledger JOIN members USING (contract_no) GROUP BY ALL
)
SELECT g.channel, g.cohort_month, g.months_since, g.contracts, coalesce(a.n, 0) AS active, coalesce(a.n, 0) / g.contracts AS retention, coalesce(r.r, 0) AS revenue
FROM grid g
LEFT JOIN activity a ON a.channel IS NOT DISTINCT FROM g.channel AND a.cohort_month = g.cohort_month AND a.k = g.months_since
LEFT JOIN money r ON r.channel IS NOT DISTINCT FROM g.channel AND r.cohort_month = g.cohort_month AND r.k = g.months_since
