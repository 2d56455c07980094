SELECT communication_name,
       CAST(year(started_at) AS INTEGER) AS year,
       CAST(month(started_at) AS INTEGER) AS month,
       count(*) AS sends
FROM message_sends
GROUP BY ALL
