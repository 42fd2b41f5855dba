SELECT table_name, raw_id, raw_date, if(year(dmy) >= 1753, 1, 0) AS is_date FROM dated_rows
