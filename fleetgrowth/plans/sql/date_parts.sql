SELECT invoice_id, CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month
FROM topup_invoices
