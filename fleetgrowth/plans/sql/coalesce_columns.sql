SELECT billing_id, modified_at,
       coalesce(cards_embossed, cards_generated) AS cards_embossed,
       coalesce(cards_active_month, cards_active, 0) AS cards_active_month
FROM billing_codes
