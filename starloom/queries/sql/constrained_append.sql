SELECT 'orders_dimen' AS table_name, message_id, verdict FROM order_verdicts
UNION ALL SELECT 'shipping_dimen', message_id, verdict FROM shipment_verdicts
UNION ALL SELECT 'market_fact', message_id, verdict FROM fact_verdicts
