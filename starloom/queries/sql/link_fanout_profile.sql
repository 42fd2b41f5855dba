WITH uses AS (
    SELECT unnest(['cust_id', 'ord_id', 'prod_id', 'ship_id']) AS kind,
           unnest([cust_id, ord_id, prod_id, ship_id]) AS key_value, 1 AS line
    FROM star_lines
),
loads AS (
    SELECT kind, key_value, count(line) AS n,
           100 * count(*) OVER (PARTITION BY kind ORDER BY count(line))
               // count(*) OVER (PARTITION BY kind) AS percent_reached
    FROM dimension_keys LEFT JOIN uses USING (kind, key_value) WHERE copies = 1
    GROUP BY kind, key_value
)
SELECT 'fk_' || number AS constraint_name, count(n) AS parent_rows,
       count(*) FILTER (n = 0) AS unused_parents,
       min(n) FILTER (percent_reached >= 50) AS median_load,
       min(n) FILTER (percent_reached >= 99) AS p99_load, max(n) AS max_load,
       first(key_value ORDER BY n DESC, key_value) AS top_key,
       max(n) / nullif(sum(n), 0) AS top_share
FROM links LEFT JOIN loads USING (kind) GROUP BY number
