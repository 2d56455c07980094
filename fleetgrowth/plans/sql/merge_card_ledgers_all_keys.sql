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
keys AS (
  SELECT contract_no, year, month FROM t
  UNION SELECT contract_no, year, month FROM f
  UNION SELECT contract_no, year, month FROM c
)
SELECT k.contract_no, k.year, k.month,
       coalesce(t.authorized, 0) AS authorized,
       coalesce(f.topup, 0) AS topup,
       coalesce(f.client_revenue, 0) AS client_revenue,
       coalesce(t.network_fee, 0) AS network_fee,
       coalesce(c.cobrand_commission, 0) AS cobrand_commission,
       coalesce(t.network_fee, 0) + coalesce(c.cobrand_commission, 0) AS network_revenue
FROM keys k
LEFT JOIN t ON t.contract_no IS NOT DISTINCT FROM k.contract_no AND t.year = k.year AND t.month = k.month
LEFT JOIN f ON f.contract_no IS NOT DISTINCT FROM k.contract_no AND f.year = k.year AND f.month = k.month
LEFT JOIN c ON c.contract_no IS NOT DISTINCT FROM k.contract_no AND c.year = k.year AND c.month = k.month
