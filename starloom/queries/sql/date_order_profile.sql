SELECT column_name, count(d.table_name) AS row_count, row_count - count(raw_date) AS null_rows,
       count(dmy) AS dmy_rows, count(mdy) AS mdy_rows, count(ymd) AS ymd_rows,
       count(*) FILTER (dmy <> mdy) AS ambiguous_rows,
       count(raw_date) FILTER (coalesce(dmy, mdy, ymd) IS NULL) AS unreadable_rows,
       CASE greatest(dmy_rows, mdy_rows, ymd_rows)
            WHEN dmy_rows THEN 'dmy' WHEN mdy_rows THEN 'mdy' ELSE 'ymd' END AS best_order
FROM (VALUES ('orders_dimen', 'order_date'), ('shipping_dimen', 'ship_date'))
    AS c (table_name, column_name)
LEFT JOIN dated_rows d ON c.table_name = d.table_name
GROUP BY column_name
