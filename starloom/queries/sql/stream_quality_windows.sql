SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS hour_start, count(*) AS messages,
       count(*) FILTER (NOT keyed) AS keyless_messages,
       count(*) FILTER (order_quantity <= 0 OR discount < 0 OR discount > 1 OR sales_amount < 0)
           AS rule_breaks,
       count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS late_messages,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS sales_amount
FROM fact_messages GROUP BY hour_start
