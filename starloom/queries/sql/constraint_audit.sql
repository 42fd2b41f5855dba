WITH counts AS (
    SELECT l.*,
           (SELECT count(*) FROM dimension_keys d WHERE d.kind = l.kind AND copies = 0) AS keyless,
           (SELECT count(*) FROM dimension_keys d WHERE d.kind = l.kind AND copies <> 1) AS clashing,
           (SELECT count(*) FROM fact_keys f WHERE f.kind = l.kind AND key_value IS NULL)
               AS keyless_facts,
           (SELECT count(key_value) FROM fact_keys f ANTI JOIN dimension_keys USING (kind, key_value)
            WHERE f.kind = l.kind) AS orphans
    FROM links l
)
SELECT 'dbo' AS schema_name,
       unnest([dimension, dimension, 'market_fact', 'market_fact']) AS table_name,
       unnest(['nn_' || kind, 'pk_' || number, 'nn_' || kind, 'fk_' || number]) AS constraint_name,
       unnest(['NOT_NULL', 'PRIMARY_KEY_CONSTRAINT', 'NOT_NULL', 'FOREIGN_KEY_CONSTRAINT'])
           AS type_desc,
       kind AS column_name,
       unnest([keyless, clashing, keyless_facts, orphans]) AS violating_rows
FROM counts
