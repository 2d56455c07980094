SELECT tax_id, legal_name, CAST(length(legal_name) AS INTEGER) AS name_length FROM company_register
