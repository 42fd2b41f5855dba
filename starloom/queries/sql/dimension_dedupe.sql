SELECT cust_id, customer_name, email, phone, province, customer_segment, parent_cust_id,
       count(*) OVER (PARTITION BY cust_id) AS copies
FROM typed_customers WHERE cust_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cust_id
    ORDER BY len(list_filter(
                 [customer_name, email, phone, province, customer_segment, parent_cust_id],
                 lambda text: trim(text, ' ') <> '')) DESC,
             customer_name, email, phone, province, customer_segment, parent_cust_id) = 1
