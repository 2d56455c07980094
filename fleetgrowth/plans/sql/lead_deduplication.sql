WITH RECURSIVE known AS (
    SELECT lead_id, created_at, lower(trim(email, ' ')) AS email, nullif(tax_id, '') AS tax_id,
        regexp_replace(tax_id_masked, '[^0-9]', '', 'g') AS digits
    FROM leads
), signs AS (
    SELECT lead_id, 'email ' || email AS sign FROM known WHERE email <> ''
    UNION
    SELECT lead_id, 'tax id ' || coalesce(tax_id, lpad(digits, 14, '0')) FROM known WHERE tax_id IS NOT NULL OR length(digits) BETWEEN 1 AND 14
), reached (lead_id, other) AS (
    SELECT lead_id, lead_id FROM leads
    UNION
    SELECT r.lead_id, b.lead_id
    FROM reached r JOIN signs a ON a.lead_id = r.other JOIN signs b ON b.sign = a.sign
), prospects AS (
    SELECT lead_id, min(other) AS prospect_id FROM reached GROUP BY lead_id
)
SELECT lead_id, prospect_id, count(*) OVER (PARTITION BY prospect_id) AS prospect_leads,
    row_number() OVER (PARTITION BY prospect_id ORDER BY created_at, lead_id) = 1 AS is_first
FROM prospects JOIN leads USING (lead_id)
