SELECT table_name, raw_id, raw_date, dmy::VARCHAR AS iso_text, dmy AS date_value,
       raw_date IS NOT NULL AND dmy IS NULL AS failed
FROM dated_rows
