SELECT txn_id, card_no, transacted_at, amount, status_code, issuer_code,
       i.installment_no AS installment_no, i.commission AS commission
FROM (SELECT *, unnest(installments) AS i FROM cobrand_transactions WHERE len(installments) > 0)
UNION ALL
SELECT txn_id, card_no, transacted_at, amount, status_code, issuer_code, NULL, NULL
FROM cobrand_transactions
WHERE installments IS NULL OR len(installments) = 0
