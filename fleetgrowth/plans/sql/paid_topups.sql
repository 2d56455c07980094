SELECT contract_no,
       CAST(year(paid_at) AS INTEGER) AS year,
       CAST(month(paid_at) AS INTEGER) AS month,
       sum(amount) AS topup,
       coalesce(sum(commission), 0) + coalesce(sum(fees), 0) AS client_revenue
FROM topup_invoices
WHERE paid_at IS NOT NULL
GROUP BY ALL
