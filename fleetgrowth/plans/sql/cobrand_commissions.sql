WITH kept AS (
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
)
SELECT * FROM c
