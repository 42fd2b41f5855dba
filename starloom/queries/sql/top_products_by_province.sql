WITH sales AS (
    SELECT province, prod_id, product_name, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue,
           count(DISTINCT cust_id) AS customer_count
    FROM star_lines GROUP BY ALL
)
SELECT province,
       (row_number() OVER (PARTITION BY province ORDER BY revenue DESC, prod_id))::INTEGER AS place,
       prod_id, product_name, revenue, customer_count
FROM sales QUALIFY place <= 5
