SELECT billing_id, modified_at, lead_source, CASE WHEN contains(lead_source, 'Online Sales') OR contains(lead_source, 'store') THEN 'OLS' ELSE 'OUTRO' END AS online_flag
FROM billing_codes
