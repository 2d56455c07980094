SELECT send_id, replace(communication_name, ' ', '') AS name_without_spaces FROM message_sends
