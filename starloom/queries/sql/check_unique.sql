SELECT 'uq_email' AS constraint_name, email AS value_1, NULL::VARCHAR AS value_2,
       count(*) AS row_count, count(DISTINCT cust_id) AS customer_count
FROM typed_customers GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'uq_name_phone', customer_name, phone, count(*), count(DISTINCT cust_id)
FROM typed_customers GROUP BY customer_name, phone HAVING count(*) > 1
