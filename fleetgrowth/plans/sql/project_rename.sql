SELECT registration_sk, customer_sk, billing_code,
       activation_date AS activated_on,
       last_transaction_date AS last_transaction_on,
       status AS registration_status
FROM registrations
