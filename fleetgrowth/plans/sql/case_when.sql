SELECT auth_id, contract_no, txn_type, amount,
       CASE WHEN txn_type IN ('PURCHASE', 'BILL_PAYMENT') THEN amount
            WHEN txn_type = 'BILL_PAYMENT_REVERSAL' THEN -amount END AS signed_amount
FROM card_authorizations
