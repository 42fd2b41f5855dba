SELECT raw_id AS ord_id, order_date::VARCHAR AS order_date, order_priority, order_note
FROM typed_orders
