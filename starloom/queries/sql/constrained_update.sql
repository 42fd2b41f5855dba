-- Update 1 passes only with a lone customer whose facts, if any, have key 1 already, so it changes
-- no fact. Update 2 passes only if it addresses no row, and update 3 always does.
WITH customers AS (
    SELECT count(*) AS n, if(n > 1, n, 0) AS repeated, coalesce(sum(cust_id), 0) AS key_sum,
           (SELECT count(*) FROM star_lines WHERE cust_id <> 1) AS orphans,
           count(*) FILTER (cust_id = 1) > 0 AS has_guest
    FROM star_customers
),
products AS (
    SELECT count(*) FILTER (prod_id = 1) AS n, coalesce(sum(prod_id), 0) AS key_sum,
           if(count(*) FILTER (prod_id IN (0, 1)) = 2, 2, 0) AS repeated,
           (SELECT count(*) FROM star_lines WHERE prod_id = 1) AS orphans
    FROM star_products
),
facts AS (
    SELECT count(*) FILTER (order_quantity = 0) AS zeros,
           count(*) FILTER (sales_amount < 0) AS refunds,
           count(*) FILTER (coalesce(order_quantity, 0) = 0) AS blanks,
           -1 IN (SELECT ord_id FROM star_orders) AS has_refund_order,
           sum(ship_id) AS ships, sum(order_quantity) AS units,
           sum(ord_id) AS orders, sum(if(sales_amount < 0, -1, ord_id)) AS new_orders,
           sum(cust_id) AS buyers, sum(if(coalesce(order_quantity, 0) = 0, 1, cust_id)) AS new_buyers
    FROM star_lines
),
tries (update_no, matched_rows, null_rows, repeated_rows, orphan_rows, old_sum, new_sum) AS (
    SELECT 1, n, 0, repeated, orphans, key_sum, n FROM customers
    UNION ALL SELECT 2, zeros, zeros, 0, 0, ships, ships FROM facts
    UNION ALL SELECT 3, zeros, 0, 0, 0, units, units FROM facts
    UNION ALL SELECT 4, refunds, 0, 0, if(has_refund_order, 0, refunds), orders, new_orders FROM facts
    UNION ALL SELECT 5, n, 0, repeated, orphans, key_sum, key_sum - n FROM products
    UNION ALL SELECT 6, blanks, 0, 0, if(has_guest, 0, blanks), buyers, new_buyers FROM facts, customers
)
SELECT * EXCLUDE (old_sum, new_sum), null_rows + repeated_rows + orphan_rows = 0 AS applied,
       coalesce(if(applied, new_sum, old_sum), 0)::BIGINT AS column_sum
FROM tries
