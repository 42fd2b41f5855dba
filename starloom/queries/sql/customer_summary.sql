SELECT cust_id, c.customer_name, count(ord_id) AS fact_rows, count(DISTINCT ord_id) AS order_count,
       count(DISTINCT prod_id) AS product_count,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM star_customers c LEFT JOIN star_lines USING (cust_id) GROUP BY cust_id, c.customer_name
