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
)
SELECT cust_id, min(origin) AS master_cust_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY cust_id
