SELECT send_id, lower(communication_name) AS name_lower FROM message_sends
