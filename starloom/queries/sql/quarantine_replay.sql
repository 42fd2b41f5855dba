SELECT cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount,
       order_date, ship_date,
       CASE WHEN NOT late_order THEN 'shipment' WHEN late_shipment THEN 'both' ELSE 'order' END
           AS waited_for
FROM typed_facts JOIN star_customers USING (cust_id) JOIN star_products USING (prod_id)
JOIN extended_orders USING (ord_id) JOIN extended_shipments USING (ship_id)
WHERE late_order OR late_shipment
