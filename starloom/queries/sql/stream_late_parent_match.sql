SELECT f.message_id, f.ship_id, s.message_id AS ship_message_id,
       CASE WHEN s.received_at <= f.received_at THEN 'ready'
            WHEN s.received_at > f.received_at THEN 'waited' ELSE 'expired' END AS outcome,
       if(outcome = 'expired', NULL, greatest(f.received_at, s.received_at)) AS released_at
FROM fact_messages f
LEFT JOIN shipment_messages s ON s.ship_id = f.ship_id
    AND s.received_at BETWEEN f.received_at - INTERVAL 48 HOURS AND f.received_at + INTERVAL 48 HOURS
WHERE f.ship_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.message_id ORDER BY s.received_at, s.message_id) = 1
