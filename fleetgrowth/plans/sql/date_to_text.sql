SELECT billing_id, modified_at,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       strftime(activated_on, '%Y-%m-%d') AS activated_text,
       strftime(created_at, '%Y-%m-01') AS month_text
FROM billing_codes
