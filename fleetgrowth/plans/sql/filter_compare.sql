SELECT * FROM cobrand_transactions WHERE status_code = 2 AND issuer_code = 20
