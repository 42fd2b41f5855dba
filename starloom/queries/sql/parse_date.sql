SELECT raw_date AS date_text, count(*) AS row_count, dmy AS dmy_date, mdy AS mdy_date,
       ymd AS ymd_date, if(year(dmy) >= 1753, 1, 0) AS is_date
FROM dated_rows GROUP BY ALL
