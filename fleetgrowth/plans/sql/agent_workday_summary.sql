WITH own AS (SELECT *, started_at::DATE AS day FROM calls WHERE agent IS NOT NULL),
covering AS (SELECT * FROM own WHERE ended_at > started_at),
edges AS (
  SELECT agent, day, started_at AS ts, 1 AS step FROM covering UNION ALL SELECT agent, day, ended_at, -1 FROM covering
),
moments AS (SELECT agent, day, ts, sum(step) AS step FROM edges GROUP BY ALL),
stretches AS (
  SELECT agent, day, epoch_us(lead(ts) OVER (PARTITION BY agent, day ORDER BY ts)) - epoch_us(ts) AS us,
         sum(step) OVER (PARTITION BY agent, day ORDER BY ts) AS calls
  FROM moments
),
times AS (
  SELECT agent, day, sum(us) FILTER (calls > 0) / 1e6 AS busy, max(us) FILTER (calls = 0) / 1e6 AS pause FROM stretches GROUP BY ALL
)
SELECT o.agent, o.day, count(*) AS calls, count(*) FILTER (outcome = 'Answered') AS answered, min(started_at) AS first_call_at,
       coalesce(any_value(busy), 0)::DOUBLE AS busy_seconds, coalesce(any_value(pause), 0)::DOUBLE AS longest_pause_seconds
FROM own o LEFT JOIN times t ON t.agent = o.agent AND t.day = o.day GROUP BY o.agent, o.day
