WITH baskets AS (
    SELECT ord_id, prod_id, count(*) OVER (PARTITION BY prod_id) AS n
    FROM (SELECT DISTINCT ord_id, prod_id FROM star_lines)
)
SELECT a.prod_id, b.prod_id AS other_prod_id, count(*) AS pair_orders, a.n AS prod_orders,
       b.n AS other_orders,
       count(*) * (SELECT count(DISTINCT ord_id) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.ord_id = b.ord_id AND a.prod_id < b.prod_id
GROUP BY a.prod_id, b.prod_id, a.n, b.n HAVING count(*) >= 5
