SELECT b.billing_id, b.billing_code, b.contract_no, k.opened_on, k.status AS contract_status,
       b.account.tax_id AS tax_id, c.legal_name, c.size_code, c.state,
       b.consultant.user_id AS consultant_id, b.consultant.name AS consultant_name, b.modified_at
FROM billing_codes b
JOIN card_contracts k ON k.contract_no = b.contract_no
LEFT JOIN company_register c ON c.tax_id = b.account.tax_id
