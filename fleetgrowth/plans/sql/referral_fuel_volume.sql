WITH codes AS (
  SELECT DISTINCT billing_code FROM billing_codes
  WHERE created_at >= TIMESTAMP '2023-07-01 00:00:00'
    AND account.tax_id IS NOT NULL AND account.tax_id <> '12345679000131'
    AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref')
         OR coupon = 'refapp' OR billing_code IN ('1000033', '1000039'))
)
SELECT v.*, r.billing_code
FROM fuel_volume v JOIN registrations r ON r.registration_sk = v.registration_sk
WHERE v.reference_date >= DATE '2023-07-01' AND v.fuel_type IS NOT NULL AND v.fuel_type <> 'Others'
  AND r.billing_code IN (SELECT billing_code FROM codes)
