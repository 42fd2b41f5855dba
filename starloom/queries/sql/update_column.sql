SELECT * REPLACE (regexp_replace(cust_id, '[Cc][Uu][Ss][Tt]_', '', 'g') AS cust_id,
                  substr(ord_id, 5, length(rtrim(ord_id, ' '))) AS ord_id,
                  regexp_replace(prod_id, '[Pp][Rr][Oo][Dd]_', '', 'g') AS prod_id,
                  regexp_replace(ship_id, '[Ss][Hh][Pp]_', '', 'g') AS ship_id)
FROM market_fact
