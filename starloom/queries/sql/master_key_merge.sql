WITH RECURSIVE contacts AS (
    SELECT cust_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM star_customers WHERE contains(email, '@')
    UNION ALL
    SELECT cust_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM star_customers
),
ties AS (
    SELECT DISTINCT a.cust_id, b.cust_id AS other FROM contacts a JOIN contacts b USING (contact)
),
reached (cust_id, origin) AS (
    SELECT cust_id, cust_id FROM star_customers
    UNION
    SELECT other, origin FROM reached JOIN ties USING (cust_id) WHERE origin < other
),
masters AS (SELECT cust_id, min(origin) AS master FROM reached GROUP BY cust_id),
merged AS (
    SELECT c.cust_id AS master, c.customer_name,
           CASE WHEN moved.master IS NULL THEN c.parent_cust_id
                WHEN moved.master <> c.cust_id THEN 'Cust_' || moved.master END AS parent_cust_id
    FROM star_customers c
    LEFT JOIN ids ON kind = 'cust_id' AND raw = c.parent_cust_id
    LEFT JOIN masters moved ON moved.cust_id = key_value AND moved.master <> moved.cust_id
)
SELECT master AS cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount,
       merged.customer_name, merged.parent_cust_id
FROM star_lines JOIN masters USING (cust_id) JOIN merged USING (master)
