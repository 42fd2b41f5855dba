WITH RECURSIVE accounts AS (
    SELECT cust_id, parent_cust_id, key_value AS parent
    FROM star_customers LEFT JOIN ids ON kind = 'cust_id' AND raw = parent_cust_id
),
reached (cust_id, outcome, root_cust_id, hops) AS (
    SELECT cust_id, if(parent_cust_id IS NULL, 'rooted', 'broken'),
           if(parent_cust_id IS NULL, cust_id, NULL), if(parent_cust_id IS NULL, 0, NULL)
    FROM accounts WHERE parent IS NULL OR parent NOT IN (SELECT cust_id FROM accounts)
    UNION ALL
    SELECT a.cust_id, outcome, root_cust_id, hops + 1
    FROM accounts a JOIN reached r ON a.parent = r.cust_id
)
SELECT cust_id, coalesce(outcome, 'loop') AS outcome, root_cust_id, hops
FROM accounts LEFT JOIN reached USING (cust_id)
