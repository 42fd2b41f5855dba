SELECT cust_id, regexp_replace(cust_id, '[Cc][Uu][Ss][Tt]_', '', 'g') AS cust_text,
       prod_id, regexp_replace(prod_id, '[Pp][Rr][Oo][Dd]_', '', 'g') AS prod_text,
       ship_id, regexp_replace(ship_id, '[Ss][Hh][Pp]_', '', 'g') AS ship_text
FROM market_fact
