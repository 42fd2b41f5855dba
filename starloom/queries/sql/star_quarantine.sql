WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM typed_facts),
line_ids AS (
    SELECT line, raw, unnest(['cust_id', 'ord_id', 'prod_id', 'ship_id']) AS kind,
           unnest([cust_id, ord_id, prod_id, ship_id]) AS key_value,
           unnest([raw.cust_id, raw.ord_id, raw.prod_id, raw.ship_id]) AS raw_id
    FROM numbered
)
SELECT 'market_fact' AS table_name, raw.cust_id, raw.ord_id, raw.prod_id, raw.ship_id,
       kind AS failed_column,
       CASE WHEN raw_id IS NULL THEN 'null_id' WHEN key_value IS NULL THEN 'bad_id'
            WHEN copies > 1 THEN 'rejected_parent' ELSE 'no_parent' END AS reason
FROM line_ids JOIN links USING (kind)
LEFT JOIN (SELECT DISTINCT kind, key_value, copies FROM dimension_keys) USING (kind, key_value)
WHERE copies IS DISTINCT FROM 1
QUALIFY number = min(number) OVER (PARTITION BY line)
UNION ALL
SELECT dimension, if(number = 1, raw_id, NULL), if(number = 2, raw_id, NULL),
       if(number = 3, raw_id, NULL), if(number = 4, raw_id, NULL), kind,
       CASE WHEN raw_id IS NULL THEN 'null_id' WHEN key_value IS NULL THEN 'bad_id'
            ELSE 'repeated_key' END
FROM dimension_keys JOIN links USING (kind) WHERE copies <> 1
