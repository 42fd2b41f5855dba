WITH labels (table_name, column_name, spelling) AS (
    SELECT 'cust_dimen', 'province', province FROM cust_dimen
    UNION ALL SELECT 'cust_dimen', 'customer_segment', customer_segment FROM cust_dimen
    UNION ALL SELECT 'orders_dimen', 'order_priority', order_priority FROM orders_dimen
    UNION ALL SELECT 'prod_dimen', 'product_category', product_category FROM prod_dimen
    UNION ALL SELECT 'shipping_dimen', 'ship_mode', ship_mode FROM shipping_dimen
    UNION ALL SELECT 'shipping_dimen', 'depot', depot FROM shipping_dimen
),
counts AS (SELECT *, count(*) AS row_count FROM labels WHERE trim(spelling, ' ') <> '' GROUP BY ALL)
SELECT *, first(spelling) OVER (
           PARTITION BY column_name, translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                               'abcdefghijklmnopqrstuvwxyz')
           ORDER BY row_count DESC, spelling) AS usual_spelling
FROM counts QUALIFY spelling <> usual_spelling
