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
counts AS (SELECT *, count(*) AS n, trim(cell, ' ') AS bare FROM cells GROUP BY ALL),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
    WHERE table_name = 'market_fact' OR table_name IN (SELECT dimension FROM links)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows, count(cell) AS distinct_values,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows,
       if(is_text, coalesce(sum(n) FILTER (bare = ''), 0), NULL)::BIGINT AS blank_rows,
       if(is_text, coalesce(sum(n) FILTER (bare NOT IN ('', cell)), 0), NULL)::BIGINT AS padded_rows,
       if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
