SELECT CAST(date_trunc('month', last_purchase_at) AS DATE) AS month, count(*) AS contracts
FROM (
  SELECT contract_no, max(authorized_at) AS last_purchase_at
  FROM card_authorizations
  WHERE txn_type = 'PURCHASE' AND contract_no IS NOT NULL
  GROUP BY ALL
)
GROUP BY ALL
