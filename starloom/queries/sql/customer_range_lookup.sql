SELECT cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount
FROM star_lines WHERE cust_id BETWEEN 20 AND 99
