SELECT contract_no, CAST(date_trunc('month', authorized_at) AS DATE) AS month,
       count(DISTINCT card_no) AS active_cards, count(DISTINCT auth_id) AS purchases
FROM card_authorizations
WHERE txn_type = 'PURCHASE' AND contract_no IS NOT NULL
GROUP BY ALL
