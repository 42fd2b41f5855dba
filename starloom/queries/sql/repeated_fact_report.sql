SELECT cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount,
       count(*) AS copies, count(DISTINCT raw) AS spellings,
       (sales_amount * (count(*) - 1))::DECIMAL(22, 2) AS surplus_amount
FROM typed_facts WHERE keyed
GROUP BY cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount
HAVING count(*) > 1
