SELECT DISTINCT message_id, ship_id, ship_date, ship_mode, 'central' AS depot,
       coalesce(ship_mode, 'road') AS ship_mode_filled
FROM shipping_feed
