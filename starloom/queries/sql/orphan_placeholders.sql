WITH used AS (
    SELECT kind, key_value, count(*) AS uses
    FROM (SELECT unnest(['cust_id', 'ord_id', 'prod_id', 'ship_id']) AS kind,
                 unnest([cust_id, ord_id, prod_id, ship_id]) AS key_value
          FROM typed_facts WHERE keyed)
    GROUP BY ALL
)
SELECT dimension AS table_name, key_value,
       CASE WHEN copies = 1 THEN 'extract' WHEN copies > 1 THEN 'repeated' ELSE 'absent' END
           AS origin,
       coalesce(uses, 0) AS fact_rows
FROM (FROM (SELECT DISTINCT kind, key_value, copies FROM dimension_keys)
      FULL JOIN used USING (kind, key_value))
JOIN links USING (kind)
WHERE copies = 1 OR uses > 0
