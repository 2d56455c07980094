SELECT state, count(tax_id) AS companies FROM company_register GROUP BY ALL
