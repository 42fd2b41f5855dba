SELECT message_id, f.cust_id, sold_at, version_no, province, customer_segment
FROM (SELECT *, coalesce(sent_at, received_at) AS sold_at FROM fact_messages) f
LEFT JOIN customer_periods p ON p.cust_id = f.cust_id
    AND sold_at >= coalesce(valid_from, '-infinity') AND sold_at < coalesce(valid_to, 'infinity')
