SELECT tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM tax_id_list
