SELECT billing_id, modified_at, product_profile AS raw_profile, product_record_type,
       CASE WHEN product_profile IS NULL OR product_profile = '' THEN product_record_type ELSE product_profile END AS product_profile
FROM billing_codes
