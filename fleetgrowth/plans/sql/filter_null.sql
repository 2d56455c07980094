SELECT * FROM topup_invoices WHERE paid_at IS NOT NULL AND commission IS NULL
