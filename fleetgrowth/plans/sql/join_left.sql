SELECT b.billing_id, b.modified_at, b.account.tax_id AS tax_id, c.legal_name, c.activity_code, c.size_code
FROM billing_codes b
LEFT JOIN company_register c ON c.tax_id = b.account.tax_id
