WITH c AS (
    SELECT c_custkey, coalesce(c_acctbal >= 0, true)
                      AND coalesce(c_nationkey IN (SELECT n_nationkey FROM nation), false) AS sound
    FROM customer
),
s AS (
    SELECT s_suppkey, coalesce(s_nationkey IN (SELECT n_nationkey FROM nation), false) AS sound
    FROM supplier
),
o AS (
    SELECT o_orderkey, c_custkey IS NOT NULL AS sound, coalesce(c.sound, false) AS published
    FROM orders LEFT JOIN c ON o_custkey = c_custkey
),
fates (table_name, sound, parents_published) AS (
    SELECT 'nation', true, true FROM nation
    UNION ALL SELECT 'part', true, true FROM part
    UNION ALL SELECT 'customer', sound, true FROM c
    UNION ALL SELECT 'supplier', sound, true FROM s
    UNION ALL SELECT 'orders', sound, published FROM o
    UNION ALL
    SELECT 'lineitem',
           coalesce(l_quantity > 0, true) AND list_count([o_orderkey, p_partkey, s_suppkey]) = 3,
           o.published AND s.sound
    FROM lineitem LEFT JOIN o ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN s ON l_suppkey = s_suppkey
    UNION ALL
    SELECT unnest(['nation', 'part', 'customer', 'supplier', 'orders', 'lineitem']), NULL, NULL
)
SELECT table_name, count(sound) AS input_rows, count(*) FILTER (NOT sound) AS own_fault_rows,
       count(*) FILTER (sound AND NOT parents_published) AS cascaded_rows,
       count(*) FILTER (sound AND parents_published) AS published_rows
FROM fates GROUP BY table_name
