SELECT auth_id, CAST(date_trunc('month', authorized_at) AS DATE) AS auth_month FROM card_authorizations
