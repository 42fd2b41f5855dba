SELECT cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount,
       order_date, ship_date
FROM star_lines
