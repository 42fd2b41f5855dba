WITH stored_keys AS (
    SELECT 1 AS attempt, true AS is_fact, kind, key_value FROM fact_keys
    UNION ALL SELECT 1, false, kind, key_value FROM dimension_keys
    UNION ALL SELECT 2, false, kind, key_value FROM dimension_keys WHERE copies = 1
    UNION ALL SELECT 2, true, unnest(['cust_id', 'ord_id', 'prod_id', 'ship_id']),
                     unnest([cust_id, ord_id, prod_id, ship_id]) FROM star_lines
),
held AS (
    SELECT *, count(*) FILTER (NOT is_fact) OVER (PARTITION BY attempt, kind, key_value) AS parents
    FROM stored_keys
),
per_link AS (
    SELECT attempt, kind, number, dimension,
           count(*) FILTER (is_fact) AS facts, count(*) FILTER (NOT is_fact) AS members,
           count(*) FILTER (is_fact AND key_value IS NULL) AS keyless_facts,
           count(*) FILTER (NOT is_fact AND key_value IS NULL) AS keyless_members,
           count(*) FILTER (NOT is_fact AND (key_value IS NULL OR parents > 1)) AS bad_members,
           count(key_value) FILTER (is_fact AND parents = 0) AS orphans
    FROM (SELECT unnest([1, 2]) AS attempt, * FROM links) LEFT JOIN held USING (attempt, kind)
    GROUP BY ALL
),
requests (attempt, table_name, constraint_name, row_count, violating_rows, bad_parents) AS (
    SELECT attempt, dimension, 'nn_' || kind, members, keyless_members, 0 FROM per_link
    UNION ALL SELECT attempt, dimension, 'pk_' || number, members, bad_members, 0 FROM per_link
    UNION ALL SELECT attempt, 'market_fact', 'nn_' || kind, facts, keyless_facts, 0 FROM per_link
    UNION ALL SELECT attempt, 'market_fact', 'fk_' || number, facts, orphans, bad_members FROM per_link
    UNION ALL SELECT 1, 'market_fact', 'ck_quantity', count(*), count(*) FILTER (order_quantity <= 0), 0
              FROM typed_facts
    UNION ALL SELECT 2, 'market_fact', 'ck_quantity', count(*), count(*) FILTER (order_quantity <= 0), 0
              FROM star_lines
    UNION ALL SELECT 1, 'prod_dimen', 'ck_price', count(*), count(*) FILTER (list_price < 0), 0
              FROM typed_products
    UNION ALL SELECT 2, 'prod_dimen', 'ck_price', count(*), count(*) FILTER (list_price < 0), 0
              FROM star_products
)
SELECT * EXCLUDE (bad_parents), violating_rows + bad_parents = 0 AS recorded FROM requests
