WITH g AS (
  SELECT communication_name, started_at, service,
         sum(message_count) AS msum,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered,
         count(*) FILTER (WHERE status = 'Rejected') AS rejected,
         count(*) FILTER (WHERE status = 'Undeliverable') AS undeliverable,
         count(*) FILTER (WHERE status = 'Expired') AS expired,
         sum(opens) AS osum,
         sum(clicks) AS csum,
         count(*) FILTER (WHERE seen_at IS NOT NULL AND service = 'Chat') AS views
  FROM message_sends
  GROUP BY ALL
)
SELECT communication_name, started_at, service,
       coalesce(msum, 0) AS messages,
       delivered,
       delivered / nullif(coalesce(msum, 1), 0) AS delivery_rate,
       rejected, undeliverable, expired,
       coalesce(osum, 0) AS opens,
       coalesce(osum, 0) / nullif(delivered, 0) AS open_rate,
       coalesce(csum, 0) AS clicks,
       coalesce(csum, 0) / nullif(coalesce(osum, 1), 0) AS click_rate,
       views,
       CASE WHEN regexp_matches(lower(communication_name), 'usu[áa]rios') THEN 'users'
       WHEN contains(lower(communication_name), 'clientes') OR contains(lower(communication_name), 'refappoficial') THEN 'customers'
       WHEN contains(replace(lower(communication_name), ' ', ''), 'parceirocard') THEN 'partner'
       WHEN contains(lower(communication_name), 'canais') THEN 'channels'
       WHEN contains(lower(communication_name), 'teste') THEN 'test'
       WHEN contains(lower(communication_name), 'refcard') OR contains(lower(communication_name), 'brandcard') OR contains(lower(communication_name), 'refappcard') THEN 'card'
       ELSE 'other' END AS campaign
FROM g
