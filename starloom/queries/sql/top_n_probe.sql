SELECT table_name, key_value, raw_date, if(year(mdy) >= 1753, 1, 0) AS is_date_mdy,
       if(year(dmy) >= 1753, 1, 0) AS is_date_dmy
FROM dated_rows
QUALIFY row_number() OVER (
    PARTITION BY table_name ORDER BY key_value NULLS LAST, raw_date NULLS LAST) = 1
