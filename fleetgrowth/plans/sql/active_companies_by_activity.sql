SELECT activity_code, count(tax_id) AS company_count
FROM company_register
WHERE status = 'Active'
GROUP BY activity_code
