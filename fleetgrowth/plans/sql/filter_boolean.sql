SELECT billing_id, billing_code, lead_source, origin_name, coupon, created_at
FROM billing_codes
WHERE (created_at >= TIMESTAMP '2023-09-01 00:00:00' AND lead_source = 'Referral')
   OR contains(origin_name, 'refapp') OR contains(origin_name, 'store-ref')
   OR coupon = 'refapp'
