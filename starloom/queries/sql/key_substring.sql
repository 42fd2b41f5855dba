SELECT table_name, ord_id, length(rtrim(ord_id, ' '))::INTEGER AS id_length,
       substr(ord_id, 5, id_length) AS ord_text
FROM (SELECT 'orders_dimen' AS table_name, ord_id FROM orders_dimen
      UNION ALL SELECT 'market_fact', ord_id FROM market_fact)
