SELECT billing_id, modified_at,
       try_cast(billing_code AS BIGINT) AS code_number,
       CAST(contract_no AS VARCHAR) AS contract_text,
       CAST(days_idle AS VARCHAR) AS days_idle_text
FROM billing_codes
