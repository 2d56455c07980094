SELECT billing_id, modified_at, billing_code || '-' || billing_type AS code_and_type FROM billing_codes
