SELECT contract_no,
       CAST(year(authorized_at) AS INTEGER) AS year,
       CAST(month(authorized_at) AS INTEGER) AS month,
       sum(CASE WHEN txn_type = 'PURCHASE' THEN amount ELSE 0 END) AS purchases,
       sum(CASE WHEN txn_type = 'BILL_PAYMENT' THEN amount ELSE 0 END) AS bill_payments,
       sum(CASE WHEN txn_type = 'BILL_PAYMENT_REVERSAL' THEN amount ELSE 0 END) AS bill_reversals
FROM card_authorizations
GROUP BY ALL
