WITH referred AS (
  SELECT date_trunc('month', created_at)::DATE AS month, CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
         WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
         WHEN origin_name = 'store-ref' THEN 'store_abandonment'
         ELSE lead_source END AS channel, tax_id, created_at FROM leads
  WHERE created_at >= TIMESTAMP '2023-07-01' AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref'))
),
companies AS (SELECT month, channel, tax_id, min(created_at) AS first_at FROM referred WHERE tax_id IS NOT NULL GROUP BY ALL),
won AS (
  SELECT month, channel, count(*) AS companies,
         count(*) FILTER (EXISTS (SELECT 1 FROM billing_codes b WHERE b.account.tax_id = c.tax_id AND b.created_at > c.first_at)) AS converted
  FROM companies c GROUP BY ALL
)
SELECT r.month, r.channel, count(*) AS leads, coalesce(any_value(w.companies), 0) AS companies, coalesce(any_value(w.converted), 0) AS converted,
       any_value(w.converted) / any_value(w.companies) AS conversion_rate
FROM referred r LEFT JOIN won w ON w.month = r.month AND w.channel IS NOT DISTINCT FROM r.channel GROUP BY r.month, r.channel
