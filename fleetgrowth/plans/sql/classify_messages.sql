SELECT communication_name, CASE WHEN regexp_matches(lower(communication_name), 'usu[áa]rios') THEN 'users'
       WHEN contains(lower(communication_name), 'clientes') OR contains(lower(communication_name), 'refappoficial') THEN 'customers'
       WHEN contains(replace(lower(communication_name), ' ', ''), 'parceirocard') THEN 'partner'
       WHEN contains(lower(communication_name), 'canais') THEN 'channels'
       WHEN contains(lower(communication_name), 'teste') THEN 'test'
       WHEN contains(lower(communication_name), 'refcard') OR contains(lower(communication_name), 'brandcard') OR contains(lower(communication_name), 'refappcard') THEN 'card'
       ELSE 'other' END AS campaign
FROM (SELECT DISTINCT communication_name FROM message_sends)
