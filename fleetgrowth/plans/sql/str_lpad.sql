SELECT tax_id, lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') AS padded FROM tax_id_list
