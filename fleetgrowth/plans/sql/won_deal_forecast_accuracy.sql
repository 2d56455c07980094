WITH deals AS (
  SELECT *, date_trunc('month', stage_changed_on) AS m FROM opportunities
  WHERE stage = 'Won' AND billing_code IS NOT NULL AND monthly_forecast IS NOT NULL AND stage_changed_on IS NOT NULL
    AND date_trunc('month', stage_changed_on) + INTERVAL 3 MONTH <= (SELECT date_trunc('month', max(reference_date)) FROM fuel_volume)
),
bought AS (
  SELECT d.opportunity_id, sum(v.volume) AS volume
  FROM deals d JOIN (SELECT DISTINCT billing_code, registration_sk FROM registrations) r USING (billing_code)
  JOIN fuel_volume v ON v.registration_sk = r.registration_sk AND v.fuel_type <> 'Others'
   AND v.reference_date >= d.m + INTERVAL 1 MONTH AND v.reference_date < d.m + INTERVAL 4 MONTH
  GROUP BY 1
)
SELECT owner_name, count(*) AS deals, sum(3 * monthly_forecast) AS forecast, coalesce(sum(volume), 0) AS actual,
       coalesce(sum(volume), 0)::DOUBLE / nullif(sum(3 * monthly_forecast), 0)::DOUBLE AS accuracy
FROM deals LEFT JOIN bought USING (opportunity_id) GROUP BY owner_name
