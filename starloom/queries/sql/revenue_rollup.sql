SELECT CASE grouping(order_year, order_month, product_category)
            WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       order_year, order_month, product_category, count(*) AS fact_rows,
       count(DISTINCT ord_id) AS order_count, count(DISTINCT cust_id) AS customer_count,
       coalesce(sum(order_quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
      FROM star_lines)
GROUP BY ROLLUP (order_year, order_month, product_category)
