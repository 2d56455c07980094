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
    FROM billing_codes WHERE contract_no IN (SELECT contract_no FROM card_contracts)
  ) WHERE rn = 1
),
register AS (
  SELECT tax_id, size_code FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY updated_at DESC, size_code ASC NULLS LAST) AS rn
    FROM company_register WHERE tax_id IS NOT NULL
  ) WHERE rn = 1
),
classes AS (
  SELECT n.contract_no,
         CASE WHEN r.size_code = 'Micro' THEN
                CASE WHEN (length(left(n.account.legal_name, 2)) > 0 AND regexp_full_match(left(n.account.legal_name, 2), '[0-9]+'))
                       OR (length(right(n.account.legal_name, 2)) > 0 AND regexp_full_match(right(n.account.legal_name, 2), '[0-9]+'))
                     THEN 'MEI' ELSE 'ME' END
              ELSE r.size_code END AS size_class
  FROM newest n LEFT JOIN register r ON r.tax_id = n.account.tax_id
)
SELECT cl.size_class, l.year, l.month, count(DISTINCT l.contract_no) AS contracts,
       sum(l.authorized) AS authorized, sum(l.topup) AS topup, sum(l.client_revenue) AS client_revenue,
       sum(l.network_revenue) AS network_revenue
FROM ledger l LEFT JOIN classes cl ON cl.contract_no = l.contract_no
WHERE l.contract_no IN (SELECT contract_no FROM card_contracts)
GROUP BY ALL
