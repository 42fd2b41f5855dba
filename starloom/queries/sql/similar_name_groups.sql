-- One edit apart means that the common start and the common end leave out one character at most.
WITH tidied AS (
    SELECT translate(regexp_replace(trim(COLUMNS(['customer_name', 'province']), ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM star_customers
),
counted AS (SELECT province, customer_name, count(*) AS customers FROM tidied GROUP BY ALL),
near_in_length AS (
    SELECT a.province, a.customer_name AS one, b.customer_name AS other,
           a.customers AS customer_count, b.customers AS other_count,
           greatest(length(one), length(other)) AS longer, least(length(one), length(other)) AS shorter
    FROM counted a JOIN counted b ON a.province = b.province AND a.customer_name <= b.customer_name
    WHERE a.province <> '' AND shorter > 0 AND longer - shorter <= 1
)
SELECT province, one AS customer_name, other AS other_name, if(one = other, 0, 1) AS edits,
       customer_count, other_count
FROM near_in_length
WHERE CASE WHEN one = other THEN customer_count > 1
           WHEN left(one, shorter // 2) = left(other, shorter // 2)
             OR right(one, shorter // 2) = right(other, shorter // 2)
           THEN list_bool_or(list_transform(range(longer), lambda n:
                left(one, n) = left(other, n)
                AND right(one, longer - 1 - n) = right(other, longer - 1 - n))) END
