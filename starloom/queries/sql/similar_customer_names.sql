-- One edit apart means that the common start and the common end leave out one character at most.
WITH tidied AS (
    SELECT cust_id,
           translate(regexp_replace(trim(COLUMNS(['customer_name', 'province']), ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM star_customers
),
near_in_length AS (
    SELECT a.cust_id, b.cust_id AS other_cust_id, a.customer_name AS one, b.customer_name AS other,
           greatest(length(one), length(other)) AS longer, least(length(one), length(other)) AS shorter
    FROM tidied a JOIN tidied b ON a.province = b.province AND a.cust_id < b.cust_id
    WHERE a.province <> '' AND shorter > 0 AND longer - shorter <= 1
)
SELECT cust_id, other_cust_id, if(one = other, 0, 1) AS edits
FROM near_in_length
WHERE CASE WHEN left(one, shorter // 2) = left(other, shorter // 2)
             OR right(one, shorter // 2) = right(other, shorter // 2)
           THEN list_bool_or(list_transform(range(longer), lambda n:
                left(one, n) = left(other, n)
                AND right(one, longer - 1 - n) = right(other, longer - 1 - n))) END
