SELECT message_id, ord_id,
       CASE WHEN holder_message_id = message_id THEN 'inserted'
            WHEN holder_message_id <> message_id THEN 'key_taken' ELSE verdict END AS verdict,
       holder_message_id
FROM (SELECT *, CASE WHEN verdict NOT IN ('no_key', 'key_exists') THEN first(message_id) OVER (
                    PARTITION BY ord_id ORDER BY received_at, message_id) END AS holder_message_id
      FROM order_verdicts)
