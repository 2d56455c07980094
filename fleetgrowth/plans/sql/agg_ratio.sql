SELECT communication_name,
       CAST(coalesce(sum(opens), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(message_count), 1) AS DOUBLE), 0) AS open_ratio
FROM message_sends
GROUP BY ALL
