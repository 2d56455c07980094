SELECT * FROM card_authorizations a
WHERE a.contract_no IN (SELECT contract_no FROM card_contracts WHERE contract_no IS NOT NULL)
