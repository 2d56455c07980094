WITH listed AS (
  SELECT lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') AS tax_id FROM tax_id_list WHERE tax_id IS NOT NULL
),
cust AS (
  SELECT c.tax_id, c.customer_sk FROM fleet_customers c WHERE c.tax_id IN (SELECT tax_id FROM listed)
),
regs AS (
  SELECT cust.tax_id, r.registration_sk, r.activation_date, r.last_transaction_date, r.status
  FROM cust JOIN (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY registration_sk ORDER BY version_start DESC) AS rn
      FROM registrations WHERE TRUE
    ) WHERE rn = 1
  ) r ON r.customer_sk = cust.customer_sk
),
vol AS (
  SELECT * FROM fuel_volume WHERE reference_date >= DATE '2024-09-01' AND fuel_type IS NOT NULL AND fuel_type <> 'Others'
),
rev AS (
  SELECT registration_sk, reference_date, sum(revenue_total) AS revenue
  FROM fuel_revenue WHERE reference_date >= DATE '2024-09-01'
  GROUP BY ALL
)
SELECT regs.tax_id, regs.activation_date, regs.last_transaction_date, regs.status,
       vol.reference_date, vol.product_type,
       sum(vol.volume) AS volume, sum(vol.liters) AS liters, max(rev.revenue) AS revenue
FROM regs
JOIN vol ON vol.registration_sk = regs.registration_sk
LEFT JOIN rev ON rev.registration_sk = regs.registration_sk AND rev.reference_date = vol.reference_date
GROUP BY ALL
