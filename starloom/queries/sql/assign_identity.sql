SELECT 995 + 5 * row_number() OVER (
           ORDER BY cust_id NULLS FIRST, ord_id NULLS FIRST, prod_id NULLS FIRST,
                    ship_id NULLS FIRST, order_quantity NULLS FIRST, discount NULLS FIRST,
                    sales_amount NULLS FIRST) AS line_id,
       cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount
FROM typed_facts
