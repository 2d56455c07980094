SELECT send_id, seconds, seconds % 60.0 AS remainder
FROM (SELECT send_id, epoch(seen_at) - epoch(sent_at) AS seconds FROM message_sends WHERE seen_at IS NOT NULL)
