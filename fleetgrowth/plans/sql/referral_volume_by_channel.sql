WITH referred AS (
  SELECT * FROM billing_codes
  WHERE created_at >= TIMESTAMP '2023-07-01 00:00:00'
    AND account.tax_id IS NOT NULL AND account.tax_id <> '12345679000131'
    AND (lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref')
         OR coupon = 'refapp' OR billing_code IN ('1000033', '1000039'))
),
codes AS (
  SELECT billing_code,
         CASE WHEN lead_source IN ('Referral', 'Referral Qualified') THEN 'direct'
              WHEN lead_source = 'Online Sales' OR origin_name = 'refapp' THEN 'store_self_service'
              WHEN origin_name = 'store-ref' THEN 'store_abandonment'
              ELSE lead_source END AS channel
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY billing_code ORDER BY modified_at DESC, billing_id DESC, created_at DESC
    ) AS rn
    FROM referred
  ) WHERE rn = 1
),
regs AS (
  SELECT registration_sk, billing_code FROM (
    SELECT *, row_number() OVER (PARTITION BY registration_sk ORDER BY version_start DESC) AS rn FROM registrations
  ) WHERE rn = 1
)
SELECT c.channel, v.reference_date, count(DISTINCT r.billing_code) AS billing_codes,
       sum(v.volume) AS volume, sum(v.liters) AS liters
FROM fuel_volume v
JOIN regs r ON r.registration_sk = v.registration_sk
JOIN codes c ON c.billing_code = r.billing_code
WHERE v.reference_date >= DATE '2023-07-01' AND v.fuel_type NOT IN ('Others')
GROUP BY ALL
