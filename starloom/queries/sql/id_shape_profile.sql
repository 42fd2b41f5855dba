SELECT table_name, kind AS column_name, regexp_replace(raw_id, '[0-9]+', '9', 'g') AS id_shape,
       count(*) AS row_count, count(key_value) AS rows_with_key, min(raw_id) AS example_id
FROM (SELECT 'market_fact' AS table_name, kind, raw_id, key_value FROM fact_keys
      UNION ALL SELECT dimension, kind, raw_id, key_value FROM dimension_keys JOIN links USING (kind))
GROUP BY ALL
