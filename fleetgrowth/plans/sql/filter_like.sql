SELECT billing_id, billing_code, lead_source, modified_at
FROM billing_codes
WHERE contains(lead_source, 'Online Sales') OR contains(lead_source, 'store')
