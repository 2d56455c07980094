WITH a AS (
  SELECT contract_no,
         CAST(year(authorized_at) AS INTEGER) AS year,
         CAST(month(authorized_at) AS INTEGER) AS month,
         sum(CASE WHEN txn_type = 'PURCHASE' THEN amount ELSE 0 END)
       + sum(CASE WHEN txn_type = 'BILL_PAYMENT' THEN amount ELSE 0 END)
       - sum(CASE WHEN txn_type = 'BILL_PAYMENT_REVERSAL' THEN amount ELSE 0 END) AS authorized
  FROM card_authorizations
  GROUP BY ALL
),
p AS (
  SELECT contract_no,
         CAST(year(paid_at) AS INTEGER) AS year,
         CAST(month(paid_at) AS INTEGER) AS month,
         sum(amount) AS topup
  FROM topup_invoices
  WHERE paid_at IS NOT NULL
  GROUP BY ALL
)
SELECT coalesce(a.contract_no, p.contract_no) AS contract_no,
       coalesce(a.year, p.year) AS year,
       coalesce(a.month, p.month) AS month,
       coalesce(a.authorized, 0) AS authorized,
       coalesce(p.topup, 0) AS topup
FROM a FULL OUTER JOIN p
  ON a.contract_no = p.contract_no AND a.year = p.year AND a.month = p.month
