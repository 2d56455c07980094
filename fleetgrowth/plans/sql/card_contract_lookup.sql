SELECT card.card_no AS card_no, contract_no, card.issued_on AS issued_on, card.blocked AS blocked, status
FROM (SELECT contract_no, status, unnest(cards) AS card FROM card_contracts)
