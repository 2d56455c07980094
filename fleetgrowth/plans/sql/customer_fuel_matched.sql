WITH listed AS (
  SELECT lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') AS tax_id FROM tax_id_list WHERE tax_id IS NOT NULL
),
cust AS (
  SELECT l.tax_id, c.customer_sk FROM listed l JOIN fleet_customers c ON c.tax_id = l.tax_id
),
regs AS (
  SELECT cust.tax_id, r.registration_sk, r.activation_date, r.last_transaction_date, r.status
  FROM cust JOIN registrations r ON r.customer_sk = cust.customer_sk
),
vol AS (
  SELECT * FROM fuel_volume WHERE reference_date >= DATE '2024-09-01' AND fuel_type IS NOT NULL AND fuel_type <> 'Others'
)
SELECT regs.tax_id, regs.activation_date, regs.last_transaction_date, regs.status,
       vol.reference_date, vol.product_type,
       sum(vol.volume) AS volume, sum(vol.liters) AS liters, sum(rev.revenue_total) AS revenue
FROM regs
JOIN vol ON vol.registration_sk = regs.registration_sk
JOIN fuel_revenue rev ON rev.registration_sk = vol.registration_sk AND rev.reference_date = vol.reference_date
GROUP BY ALL
