SELECT b.billing_id, b.modified_at, translate(b.account.tax_id_masked, './-', '') AS stripped_tax_id,
       c.legal_name, c.size_code
FROM billing_codes b
LEFT JOIN company_register c ON c.tax_id = translate(b.account.tax_id_masked, './-', '')
