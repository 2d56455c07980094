WITH r AS (
  SELECT *, CAST(date_trunc('month', started_at) AS DATE) AS month FROM message_sends
),
comms AS (
  SELECT service, month, count(*) AS communications
  FROM (SELECT DISTINCT service, month, communication_name, started_at FROM r)
  GROUP BY ALL
),
totals AS (
  SELECT service, month,
         coalesce(sum(message_count), 0) AS messages,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered,
         coalesce(sum(opens), 0) AS opens,
         coalesce(sum(clicks), 0) AS clicks,
         count(*) FILTER (WHERE seen_at IS NOT NULL AND service = 'Chat') AS views
  FROM r GROUP BY ALL
)
SELECT t.service, t.month, c.communications, t.messages, t.delivered, t.opens, t.clicks, t.views,
       t.delivered / nullif(t.messages, 0) AS delivery_rate,
       t.opens / nullif(t.delivered, 0) AS open_rate,
       t.clicks / nullif(t.opens, 0) AS click_rate
FROM totals t JOIN comms c ON c.service = t.service AND c.month IS NOT DISTINCT FROM t.month
