SELECT cust_id, message_id, changed_at, is_deleted,
       customer_name, email, phone, province, customer_segment, parent_cust_id
FROM last_changes WHERE NOT is_deleted
UNION ALL BY NAME
SELECT cust_id, message_id, changed_at, is_deleted FROM last_changes WHERE is_deleted
