SELECT billing_id, modified_at, lead_source, origin_name, utm_campaign,
       CASE WHEN lead_source = 'Referral' THEN origin_name
       WHEN lead_source = 'Online Sales' THEN utm_campaign
       WHEN origin_name = 'store-ref' THEN utm_campaign END AS campaign
FROM billing_codes
