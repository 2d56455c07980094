SELECT contract_no,
       CAST(year(authorized_at) AS INTEGER) AS year,
       CAST(month(authorized_at) AS INTEGER) AS month,
       sum(CASE WHEN txn_type = 'PURCHASE' THEN amount ELSE 0 END)
     + sum(CASE WHEN txn_type = 'BILL_PAYMENT' THEN amount ELSE 0 END)
     - sum(CASE WHEN txn_type = 'BILL_PAYMENT_REVERSAL' THEN amount ELSE 0 END) AS authorized,
       sum(CASE WHEN txn_type = 'PURCHASE' AND network = 'NET_A' THEN amount ELSE 0 END) * 0.0076 AS network_fee
FROM (SELECT DISTINCT * FROM card_authorizations)
GROUP BY ALL
