WITH sent AS (
  SELECT communication_name, started_at, CASE WHEN regexp_matches(lower(communication_name), 'usu[áa]rios') THEN 'users'
       WHEN contains(lower(communication_name), 'clientes') OR contains(lower(communication_name), 'refappoficial') THEN 'customers'
       WHEN contains(replace(lower(communication_name), ' ', ''), 'parceirocard') THEN 'partner'
       WHEN contains(lower(communication_name), 'canais') THEN 'channels'
       WHEN contains(lower(communication_name), 'teste') THEN 'test'
       WHEN contains(lower(communication_name), 'refcard') OR contains(lower(communication_name), 'brandcard') OR contains(lower(communication_name), 'refappcard') THEN 'card'
       ELSE 'other' END AS campaign, count(*) FILTER (status = 'Delivered') AS delivered
  FROM message_sends WHERE started_at IS NOT NULL GROUP BY ALL
),
referred AS (SELECT created_at AS ts FROM leads WHERE lead_source IN ('Referral', 'Referral Qualified') OR origin_name IN ('refapp', 'store-ref')),
counted AS (
  SELECT s.*, (SELECT count(*) FROM referred WHERE ts >= s.started_at - INTERVAL 168 HOUR AND ts < s.started_at) AS leads_before,
         (SELECT count(*) FROM referred WHERE ts >= s.started_at AND ts < s.started_at + INTERVAL 168 HOUR) AS leads_after
  FROM sent s
)
SELECT communication_name, started_at, campaign, delivered, leads_before, leads_after, leads_after / nullif(leads_before, 0) AS uplift FROM counted
