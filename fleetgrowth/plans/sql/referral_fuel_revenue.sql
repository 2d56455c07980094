WITH codes AS (
  SELECT DISTINCT billing_code FROM billing_codes
  WHERE created_at >= TIMESTAMP '2023-07-01 00:00:00'
    AND account.tax_id IS NOT NULL AND account.tax_id <> '12345679000131'
    AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref')
         OR coupon = 'refapp' OR billing_code IN ('1000033', '1000039'))
),
detail AS (
  SELECT r.billing_code, f.reference_date, f.product_name, f.revenue_total, f.revenue_merchant, f.revenue_client
  FROM fuel_revenue f LEFT JOIN registrations r ON r.registration_sk = f.registration_sk
  WHERE f.product_name = 'Fuel' AND f.reference_date >= DATE '2023-07-01'
)
SELECT * FROM detail WHERE billing_code IN (SELECT billing_code FROM codes)
