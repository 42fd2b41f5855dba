WITH delays AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY ship_mode, order_priority ORDER BY delay)
                  // count(*) OVER (PARTITION BY ship_mode, order_priority) AS percent_reached
    FROM (SELECT DISTINCT ord_id, ship_id, ship_mode, order_priority,
                 (ship_date - order_date)::INTEGER AS delay
          FROM star_lines WHERE delay IS NOT NULL)
)
SELECT ship_mode, order_priority, count(*) AS pair_count, count(*) FILTER (delay < 0) AS early_pairs,
       count(*) FILTER (delay > 10) AS slow_pairs,
       min(delay) FILTER (percent_reached >= 50) AS median_days,
       min(delay) FILTER (percent_reached >= 90) AS p90_days
FROM delays GROUP BY ALL
