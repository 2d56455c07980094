WITH f AS (
  SELECT *, loaded_at >= CAST(CAST(date_trunc('month', reference_date) + INTERVAL 2 MONTH AS DATE) AS TIMESTAMP) AS late
  FROM fuel_volume
),
m AS (
  SELECT reference_date,
         count(*) AS rows,
         sum(volume) AS volume,
         count(*) FILTER (WHERE late) AS late_rows,
         coalesce(sum(volume) FILTER (WHERE late), 0) AS late_volume,
         max(loaded_at) AS latest_load
  FROM f
  GROUP BY ALL
)
SELECT reference_date, rows, volume, late_rows, late_volume,
       CAST(late_volume AS DOUBLE) / nullif(CAST(volume AS DOUBLE), 0) AS late_share,
       latest_load
FROM m
