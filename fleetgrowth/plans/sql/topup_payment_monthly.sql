SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month,
       count(*) AS invoices,
       count(*) FILTER (WHERE paid_at IS NOT NULL) AS paid_invoices,
       coalesce(sum(amount) FILTER (WHERE paid_at IS NOT NULL), 0) AS paid_amount,
       coalesce(sum(amount) FILTER (WHERE paid_at IS NULL), 0) AS open_amount,
       avg(date_diff('day', CAST(issued_at AS DATE), CAST(paid_at AS DATE))) FILTER (WHERE paid_at IS NOT NULL)
         AS avg_days_to_pay
FROM topup_invoices
GROUP BY ALL
