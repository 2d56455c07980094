SELECT tax_id, legal_name, left(legal_name, 2) AS head, right(legal_name, 2) AS tail
FROM company_register
