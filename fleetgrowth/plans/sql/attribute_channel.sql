SELECT billing_id, modified_at, lead_source, origin_name,
       CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
       WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
       WHEN origin_name = 'store-ref' THEN 'store_abandonment'
       ELSE lead_source END AS channel
FROM billing_codes
