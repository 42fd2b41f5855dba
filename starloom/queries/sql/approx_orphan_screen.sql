SELECT 'fk_' || number AS constraint_name, key_value, count(*) AS fact_rows
FROM fact_keys JOIN links USING (kind) ANTI JOIN dimension_keys USING (kind, key_value)
WHERE key_value IS NOT NULL GROUP BY number, key_value
