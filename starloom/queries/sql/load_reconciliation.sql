WITH judged AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sales_amount,
           list_count([c.cust_id, o.ord_id, p.prod_id, s.ship_id]) = 4 AS published
    FROM typed_facts f
    LEFT JOIN star_customers c ON c.cust_id = f.cust_id
    LEFT JOIN star_orders o ON o.ord_id = f.ord_id
    LEFT JOIN star_products p ON p.prod_id = f.prod_id
    LEFT JOIN star_shipments s ON s.ship_id = f.ship_id
)
SELECT order_month, count(*) AS input_rows, count(*) FILTER (published) AS published_rows,
       count(*) FILTER (NOT published) AS rejected_rows,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS input_amount,
       coalesce(sum(sales_amount) FILTER (published), 0)::DECIMAL(22, 2) AS published_amount,
       coalesce(sum(sales_amount) FILTER (NOT published), 0)::DECIMAL(22, 2) AS rejected_amount
FROM judged GROUP BY order_month
