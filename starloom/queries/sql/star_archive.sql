WITH old_lines AS (FROM star_lines WHERE order_date < DATE '2023-01-01'),
live_lines AS (FROM star_lines WHERE (order_date < DATE '2023-01-01') IS NOT TRUE),
stored (star_name, table_name, key_value, sales_amount) AS (
    SELECT 'live', 'market_fact', ord_id, sales_amount FROM live_lines
    UNION ALL SELECT 'archive', 'market_fact', ord_id, sales_amount FROM old_lines
    UNION ALL SELECT if(order_date < DATE '2023-01-01', 'archive', 'live'), 'orders_dimen', ord_id, NULL
              FROM star_orders
    UNION ALL SELECT 'live', 'cust_dimen', cust_id, NULL FROM star_customers
    UNION ALL SELECT 'live', 'prod_dimen', prod_id, NULL FROM star_products
    UNION ALL SELECT 'live', 'shipping_dimen', ship_id, NULL FROM star_shipments
              WHERE ship_id NOT IN (SELECT ship_id FROM old_lines)
                 OR ship_id IN (SELECT ship_id FROM live_lines)
    UNION ALL SELECT DISTINCT 'archive', 'cust_dimen', cust_id, NULL FROM old_lines
    UNION ALL SELECT DISTINCT 'archive', 'prod_dimen', prod_id, NULL FROM old_lines
    UNION ALL SELECT DISTINCT 'archive', 'shipping_dimen', ship_id, NULL FROM old_lines
),
listed AS (
    SELECT unnest(['live', 'archive']) AS star_name, dimension AS table_name
    FROM (SELECT dimension FROM links UNION ALL SELECT 'market_fact')
)
SELECT star_name, table_name, count(key_value) AS row_count,
       coalesce(sum(key_value), 0)::BIGINT AS key_sum,
       if(table_name = 'market_fact', coalesce(sum(sales_amount), 0), NULL)::DECIMAL(22, 2)
           AS sales_amount
FROM listed LEFT JOIN stored USING (star_name, table_name)
GROUP BY star_name, table_name
