SELECT l.tax_id AS raw_tax_id, lpad(regexp_replace(l.tax_id, '[^0-9]', '', 'g'), 14, '0') AS tax_id,
       c.customer_sk, r.registration_sk, r.version_start, r.billing_code
FROM tax_id_list l
JOIN fleet_customers c ON c.tax_id = lpad(regexp_replace(l.tax_id, '[^0-9]', '', 'g'), 14, '0')
JOIN registrations r ON r.customer_sk = c.customer_sk
