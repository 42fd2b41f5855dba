WITH totals (table_name, row_count, key_sum) AS (
    SELECT 'market_fact', count(*), sum(ord_id) FROM star_lines
    UNION ALL SELECT 'cust_dimen', count(*), sum(cust_id) FROM star_customers
    UNION ALL SELECT 'orders_dimen', count(*), sum(ord_id) FROM star_orders
    UNION ALL SELECT 'prod_dimen', count(*), sum(prod_id) FROM star_products
    UNION ALL SELECT 'shipping_dimen', count(*), sum(ship_id) FROM star_shipments
),
runs (run_name, visible) AS (VALUES ('stopped', 0), ('resumed', 1), ('repeated', 1), ('strict', 1))
SELECT run_name, table_name, visible * row_count AS row_count,
       (visible * coalesce(key_sum, 0))::BIGINT AS key_sum
FROM runs, totals
