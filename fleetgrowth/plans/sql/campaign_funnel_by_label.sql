WITH r AS (
  SELECT *, CASE WHEN regexp_matches(lower(communication_name), 'usu[áa]rios') THEN 'users'
         WHEN contains(lower(communication_name), 'clientes') OR contains(lower(communication_name), 'refappoficial') THEN 'customers'
         WHEN contains(replace(lower(communication_name), ' ', ''), 'parceirocard') THEN 'partner'
         WHEN contains(lower(communication_name), 'canais') THEN 'channels'
         WHEN contains(lower(communication_name), 'teste') THEN 'test'
         WHEN contains(lower(communication_name), 'refcard') OR contains(lower(communication_name), 'brandcard') OR contains(lower(communication_name), 'refappcard') THEN 'card'
         ELSE 'other' END AS campaign,
         CAST(date_trunc('month', started_at) AS DATE) AS month
  FROM message_sends
),
comms AS (
  SELECT campaign, month, count(*) AS communications
  FROM (SELECT DISTINCT campaign, month, communication_name, started_at, service FROM r)
  GROUP BY ALL
),
totals AS (
  SELECT campaign, month,
         coalesce(sum(message_count), 0) AS messages,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered,
         coalesce(sum(opens), 0) AS opens,
         coalesce(sum(clicks), 0) AS clicks
  FROM r GROUP BY ALL
)
SELECT t.campaign, t.month, c.communications, t.messages, t.delivered, t.opens, t.clicks,
       t.delivered / nullif(t.messages, 0) AS delivery_rate,
       t.opens / nullif(t.delivered, 0) AS open_rate,
       t.clicks / nullif(t.opens, 0) AS click_rate
FROM totals t JOIN comms c ON c.campaign = t.campaign AND c.month IS NOT DISTINCT FROM t.month
