SELECT registration_sk, version_start, CAST(activation_date + INTERVAL 3 MONTH AS DATE) AS review_date
FROM registrations
