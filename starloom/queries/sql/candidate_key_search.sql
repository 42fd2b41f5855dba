WITH subsets AS (
    SELECT [(mask & bit) > 0 FOR bit IN [1, 2, 4, 8]] AS members FROM range(1, 16) AS masks (mask)
),
sizes AS (
    SELECT members, list_where([cust_id, ord_id, prod_id, ship_id], members), count(*) AS n
    FROM typed_facts, subsets WHERE keyed GROUP BY ALL
)
SELECT array_to_string(list_where(['cust_id', 'ord_id', 'prod_id', 'ship_id'], members), ',')
           AS key_columns,
       count(n) AS distinct_values, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS clashing_rows,
       coalesce(max(n), 0) AS largest_group, count(n) / sum(n) AS uniqueness,
       clashing_rows = 0 AS is_key
FROM subsets LEFT JOIN sizes USING (members) GROUP BY members
