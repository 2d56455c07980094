WITH held AS (
  SELECT contract_no, card.card_no AS card_no, bool_or(coalesce(card.blocked, false)) AS blocked
  FROM (SELECT contract_no, unnest(cards) AS card FROM card_contracts)
  WHERE card.card_no IS NOT NULL
  GROUP BY ALL
),
used AS (
  SELECT DISTINCT contract_no, card_no FROM card_authorizations
  WHERE txn_type = 'PURCHASE' AND contract_no IS NOT NULL
),
counts AS (
  SELECT h.contract_no, count(*) AS cards,
         count(*) FILTER (WHERE h.blocked) AS blocked_cards,
         count(*) FILTER (WHERE u.card_no IS NOT NULL) AS used_cards
  FROM held h LEFT JOIN used u ON u.contract_no = h.contract_no AND u.card_no = h.card_no
  GROUP BY ALL
)
SELECT k.contract_no, coalesce(c.cards, 0) AS cards, coalesce(c.blocked_cards, 0) AS blocked_cards,
       coalesce(c.used_cards, 0) AS used_cards,
       CAST(coalesce(c.used_cards, 0) AS DOUBLE) / nullif(CAST(coalesce(c.cards, 0) AS DOUBLE), 0) AS usage_rate
FROM card_contracts k LEFT JOIN counts c ON c.contract_no = k.contract_no
