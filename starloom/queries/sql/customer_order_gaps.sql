SELECT *, row_number() OVER history AS order_no,
       (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
       (sum(order_amount) OVER history)::DECIMAL(22, 2) AS running_amount
FROM (SELECT cust_id, ord_id, order_date,
             coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS order_amount
      FROM star_lines WHERE order_date IS NOT NULL GROUP BY ALL)
WINDOW history AS (PARTITION BY cust_id ORDER BY order_date, ord_id)
