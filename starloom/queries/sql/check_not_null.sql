SELECT raw.cust_id, raw.ord_id, raw.prod_id, raw.ship_id, order_quantity, discount, sales_amount,
       concat_ws(',', if(f.cust_id IS NULL, 'cust_id', NULL), if(f.ord_id IS NULL, 'ord_id', NULL),
                 if(f.prod_id IS NULL, 'prod_id', NULL), if(f.ship_id IS NULL, 'ship_id', NULL))
           AS missing_columns,
       (4 - list_count([raw.cust_id, raw.ord_id, raw.prod_id, raw.ship_id]))::INTEGER AS null_ids
FROM typed_facts f WHERE NOT keyed
