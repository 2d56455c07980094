SELECT DISTINCT contract_no, billing_code FROM billing_codes
