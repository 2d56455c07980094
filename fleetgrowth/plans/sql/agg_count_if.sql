SELECT service, count(*) AS sends,
       count(*) FILTER (WHERE status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected
FROM message_sends
GROUP BY ALL
