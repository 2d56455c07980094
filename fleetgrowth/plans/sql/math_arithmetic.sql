SELECT invoice_id,
       amount - coalesce(commission, 0) - coalesce(fees, 0) AS net_amount,
       amount * 0.0076 AS fee_at_rate,
       amount / 2 AS half_amount
FROM topup_invoices
