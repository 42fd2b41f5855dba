-- The dates are compared after grouping, so that the comparison cannot become a join condition.
SELECT ord_id, ship_id, order_date, ship_date, (order_date - ship_date)::INTEGER AS days_early,
       count(*) AS fact_rows,
       coalesce(try(make_date(year(ship_date), day(ship_date), month(ship_date))) - order_date
                    BETWEEN 0 AND 30
                OR ship_date - try(make_date(year(order_date), day(order_date), month(order_date)))
                    BETWEEN 0 AND 30, false) AS swap_explains
FROM star_lines GROUP BY ord_id, ship_id, order_date, ship_date
HAVING bool_or(ship_date < order_date)
