WITH earlier AS (
    SELECT cust_id, [customer_name, email, phone, province, customer_segment, parent_cust_id] AS was
    FROM star_customers
),
later AS (
    SELECT cust_id, CASE WHEN NOT is_deleted
        THEN [customer_name, email, phone, province, customer_segment, parent_cust_id] END AS becomes
    FROM last_changes
),
compared AS (
    SELECT cust_id,
           unnest(['customer_name', 'email', 'phone', 'province', 'customer_segment',
                   'parent_cust_id', 'cust_id']) AS column_name,
           CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           unnest(was) AS old_value, unnest(becomes) AS new_value
    FROM later LEFT JOIN earlier USING (cust_id)
    WHERE was IS NOT NULL OR becomes IS NOT NULL
)
SELECT * FROM compared
WHERE old_value IS DISTINCT FROM new_value OR (column_name = 'cust_id' AND change_type <> 'changed')
