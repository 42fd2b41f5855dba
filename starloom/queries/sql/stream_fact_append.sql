SELECT message_id, cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount,
       order_date
FROM fact_verdicts JOIN extended_orders USING (ord_id) WHERE verdict = 'appended'
