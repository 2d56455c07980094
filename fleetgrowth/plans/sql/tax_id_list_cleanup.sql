SELECT tax_id AS raw_tax_id,
       regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
       lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') AS tax_id,
       CAST(length(lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0')) AS INTEGER) AS tax_id_length
FROM tax_id_list
