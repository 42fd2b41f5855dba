SELECT dimension AS table_name, raw_id, d.key_value,
       CASE WHEN raw_id IS NULL THEN 'null' WHEN d.key_value IS NOT NULL THEN 'ok'
            WHEN trim(cleaned, ' ') = '' THEN 'blank'
            WHEN regexp_full_match(cleaned, ' *[+-]?[0-9]+ *') THEN 'overflow'
            ELSE 'not_integer' END AS outcome
FROM dimension_keys d JOIN links USING (kind) LEFT JOIN ids ON ids.kind = d.kind AND raw = raw_id
