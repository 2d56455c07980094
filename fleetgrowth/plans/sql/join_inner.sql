WITH owners AS (
  SELECT DISTINCT card_no, contract_no
  FROM (SELECT contract_no, unnest(cards).card_no AS card_no FROM card_contracts)
  WHERE card_no IS NOT NULL
)
SELECT t.txn_id, t.card_no, o.contract_no, t.transacted_at, t.amount
FROM cobrand_transactions t JOIN owners o ON o.card_no = t.card_no
