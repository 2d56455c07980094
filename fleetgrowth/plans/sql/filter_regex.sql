SELECT * FROM message_sends WHERE regexp_matches(lower(communication_name), 'usu[áa]rios')
