SELECT contract_no,
       coalesce(sum(commission), 0) AS commission,
       coalesce(sum(fees), 0) AS fees,
       sum(coalesce(fees, 0)) AS fees_zero_filled
FROM topup_invoices
GROUP BY ALL
