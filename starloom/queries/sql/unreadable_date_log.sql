SELECT table_name, key_value,
       if(table_name = 'orders_dimen', 'order_date', 'ship_date') AS column_name,
       raw_date AS raw_value, 'unreadable_date' AS reason
FROM dated_rows WHERE raw_date IS NOT NULL AND dmy IS NULL
