SELECT registration_sk, version_start,
       CAST(date_diff('day', last_transaction_date, DATE '2024-11-15') AS INTEGER) AS days_since_last
FROM registrations
