SELECT 'pk_' || number AS constraint_name, key_value, count(*) AS row_count,
       count(DISTINCT raw_id) AS spellings, count(DISTINCT rest) AS variants
FROM dimension_keys JOIN links USING (kind) WHERE copies <> 1 GROUP BY ALL
