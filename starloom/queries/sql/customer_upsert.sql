SELECT cust_id, customer_name, email, phone, province, customer_segment, parent_cust_id,
       if(cust_id IN (SELECT cust_id FROM star_customers), 'updated', 'inserted') AS outcome
FROM last_changes WHERE NOT is_deleted
UNION ALL
SELECT c.*, if(is_deleted, 'delete_refused', 'untouched')
FROM star_customers c LEFT JOIN last_changes USING (cust_id)
WHERE is_deleted IS NULL OR (is_deleted AND cust_id IN (SELECT cust_id FROM star_lines))
