SELECT DISTINCT * FROM card_authorizations
WHERE contract_no IS NOT NULL
  AND txn_type IN ('PURCHASE', 'BILL_PAYMENT', 'BILL_PAYMENT_REVERSAL', 'PURCHASE_REVERSAL', 'WITHDRAWAL', 'FEE')
