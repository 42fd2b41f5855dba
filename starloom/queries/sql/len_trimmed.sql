SELECT length(rtrim(ord_id, ' '))::INTEGER AS id_length, count(*) AS row_count,
       count(*) FILTER (ord_id LIKE '% ') AS padded_rows
FROM market_fact GROUP BY id_length
