SELECT DISTINCT billing_code FROM billing_codes
WHERE created_at >= TIMESTAMP '2023-07-01 00:00:00'
  AND account.tax_id IS NOT NULL AND account.tax_id <> '12345679000131'
  AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref')
       OR coupon = 'refapp' OR billing_code IN ('1000033', '1000039'))
