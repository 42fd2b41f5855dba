WITH cells AS (
    SELECT 'market_fact' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM market_fact)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'cust_dimen', * FROM cust_dimen
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders_dimen', * FROM orders_dimen
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'prod_dimen', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prod_dimen)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shipping_dimen', * FROM shipping_dimen
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name || '.' || column_name AS name,
           translate(trim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS tidied,
           count(*) AS n
    FROM cells
    WHERE tidied <> ''
      AND column_name NOT IN ('order_quantity', 'discount', 'sales_amount', 'list_price')
    GROUP BY ALL
),
totals AS (SELECT name, sum(n)::BIGINT AS n, count(*) / sum(n) AS uniqueness FROM counts GROUP BY name),
matches AS (
    SELECT c.name AS child_column, p.name AS parent_column, sum(c.n)::BIGINT AS matched_rows
    FROM counts c JOIN counts p ON c.tidied = p.tidied AND c.name <> p.name GROUP BY ALL
)
SELECT child_column, parent_column, c.n AS child_rows, matched_rows,
       matched_rows / c.n AS containment, p.uniqueness AS parent_uniqueness,
       containment >= 0.9 AND parent_uniqueness >= 0.9 AS proposed
FROM matches JOIN totals c ON c.name = child_column JOIN totals p ON p.name = parent_column
