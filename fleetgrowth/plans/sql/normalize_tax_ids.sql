SELECT tax_id AS raw_tax_id,
       lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') AS padded,
       regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
       translate(tax_id, './-', '') AS stripped
FROM tax_id_list
