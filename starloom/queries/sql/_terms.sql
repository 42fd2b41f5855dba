WITH
-- Every raw id of every table and feed, its cleaned text and its key.
raw_ids AS (
    SELECT 'cust_id' AS kind, cust_id AS raw FROM market_fact
    UNION SELECT 'cust_id', cust_id FROM fact_feed
    UNION SELECT 'cust_id', cust_id FROM cust_dimen
    UNION SELECT 'cust_id', parent_cust_id FROM cust_dimen
    UNION SELECT 'cust_id', cust_id FROM cust_feed
    UNION SELECT 'ord_id', ord_id FROM market_fact
    UNION SELECT 'ord_id', ord_id FROM fact_feed
    UNION SELECT 'ord_id', ord_id FROM orders_dimen
    UNION SELECT 'ord_id', ord_id FROM orders_feed
    UNION SELECT 'prod_id', prod_id FROM market_fact
    UNION SELECT 'prod_id', prod_id FROM fact_feed
    UNION SELECT 'prod_id', prod_id FROM prod_dimen
    UNION SELECT 'ship_id', ship_id FROM market_fact
    UNION SELECT 'ship_id', ship_id FROM fact_feed
    UNION SELECT 'ship_id', ship_id FROM shipping_dimen
    UNION SELECT 'ship_id', ship_id FROM shipping_feed
),
links (kind, number, dimension, token) AS (
    VALUES ('cust_id', 1, 'cust_dimen', '[Cc][Uu][Ss][Tt]_'),
           ('ord_id', 2, 'orders_dimen', NULL),
           ('prod_id', 3, 'prod_dimen', '[Pp][Rr][Oo][Dd]_'),
           ('ship_id', 4, 'shipping_dimen', '[Ss][Hh][Pp]_')
),
ids AS (
    SELECT kind, raw,
           CASE WHEN token IS NULL THEN substr(raw, 5) ELSE regexp_replace(raw, token, '', 'g') END
               AS cleaned,
           CASE WHEN regexp_full_match(cleaned, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(cleaned, ' ') AS INTEGER) END AS key_value
    FROM raw_ids JOIN links USING (kind)
),

-- Every date text and how it reads in each field order.
day_parts AS (
    SELECT date_text,
           translate(regexp_replace(trim(date_text, ' '),
                                    ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?$', ''),
                     '/.', '--') AS day_part,
           string_split(regexp_replace(day_part, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'), '-') AS parts
    FROM (SELECT order_date AS date_text FROM orders_dimen
          UNION SELECT order_date FROM orders_feed
          UNION SELECT ship_date FROM shipping_dimen
          UNION SELECT ship_date FROM shipping_feed)
),
date_fields AS (
    SELECT date_text, field_order,
           CASE WHEN regexp_full_match(day_part, '\d{8}|\d{4}-\d\d?-\d\d?') THEN parts
                WHEN field_order = 'ymd'
                    THEN CASE WHEN regexp_full_match(day_part, '\d\d-\d\d?-\d\d?') THEN parts END
                WHEN NOT regexp_full_match(day_part, '\d\d?-\d\d?-(\d\d|\d{4})') THEN NULL
                WHEN field_order = 'dmy' THEN [parts[3], parts[2], parts[1]]
                ELSE [parts[3], parts[1], parts[2]] END AS fields,
           fields[1]::INTEGER + CASE WHEN length(fields[1]) = 4 THEN 0
                                     WHEN fields[1] < '50' THEN 2000 ELSE 1900 END AS full_year,
           CASE WHEN full_year > 0
                THEN try(make_date(full_year, fields[2]::INTEGER, fields[3]::INTEGER)) END AS reading
    FROM day_parts, (VALUES ('dmy'), ('mdy'), ('ymd')) AS field_orders (field_order)
),
dates AS (
    SELECT date_text,
           max(reading) FILTER (field_order = 'dmy') AS dmy,
           max(reading) FILTER (field_order = 'mdy') AS mdy,
           max(reading) FILTER (field_order = 'ymd') AS ymd
    FROM date_fields GROUP BY date_text
),

-- All rows with keys and day-first dates. Rows of a feed have a message_id.
all_lines AS (
    SELECT f.* REPLACE (c.key_value AS cust_id, o.key_value AS ord_id,
                        p.key_value AS prod_id, s.key_value AS ship_id),
           {'cust_id': f.cust_id, 'ord_id': f.ord_id, 'prod_id': f.prod_id, 'ship_id': f.ship_id}
               AS raw,
           list_count([c.key_value, o.key_value, p.key_value, s.key_value]) = 4 AS keyed
    FROM (FROM market_fact UNION ALL BY NAME SELECT DISTINCT * FROM fact_feed) f
    LEFT JOIN ids c ON c.kind = 'cust_id' AND c.raw = f.cust_id
    LEFT JOIN ids o ON o.kind = 'ord_id' AND o.raw = f.ord_id
    LEFT JOIN ids p ON p.kind = 'prod_id' AND p.raw = f.prod_id
    LEFT JOIN ids s ON s.kind = 'ship_id' AND s.raw = f.ship_id
),
all_orders AS (
    SELECT t.* REPLACE (key_value AS ord_id, dmy AS order_date), t.ord_id AS raw_id,
           t.order_date AS raw_date
    FROM (FROM orders_dimen UNION ALL BY NAME SELECT DISTINCT * FROM orders_feed) t
    LEFT JOIN ids ON kind = 'ord_id' AND raw = t.ord_id
    LEFT JOIN dates ON date_text = t.order_date
),
all_shipments AS (
    SELECT t.* REPLACE (key_value AS ship_id, dmy AS ship_date), t.ship_id AS raw_id,
           t.ship_date AS raw_date
    FROM (FROM shipping_dimen UNION ALL BY NAME SELECT DISTINCT * FROM shipping_feed) t
    LEFT JOIN ids ON kind = 'ship_id' AND raw = t.ship_id
    LEFT JOIN dates ON date_text = t.ship_date
),
all_customers AS (
    SELECT t.* REPLACE (key_value AS cust_id), t.cust_id AS raw_id
    FROM (FROM cust_dimen UNION ALL BY NAME SELECT DISTINCT * FROM cust_feed) t
    LEFT JOIN ids ON kind = 'cust_id' AND raw = t.cust_id
),
typed_products AS (
    SELECT t.* REPLACE (key_value AS prod_id), t.prod_id AS raw_id
    FROM prod_dimen t LEFT JOIN ids ON kind = 'prod_id' AND raw = t.prod_id
),
typed_facts AS (FROM all_lines WHERE message_id IS NULL),
typed_orders AS (FROM all_orders WHERE message_id IS NULL),
typed_shipments AS (FROM all_shipments WHERE message_id IS NULL),
typed_customers AS (FROM all_customers WHERE message_id IS NULL),
fact_messages AS (FROM all_lines WHERE message_id IS NOT NULL),
order_messages AS (FROM all_orders WHERE message_id IS NOT NULL),
shipment_messages AS (FROM all_shipments WHERE message_id IS NOT NULL),

-- The keys on both sides of the four links, one row for each row that has the column.
fact_keys AS (
    SELECT unnest(['cust_id', 'ord_id', 'prod_id', 'ship_id']) AS kind,
           unnest([cust_id, ord_id, prod_id, ship_id]) AS key_value,
           unnest([raw.cust_id, raw.ord_id, raw.prod_id, raw.ship_id]) AS raw_id, sales_amount
    FROM typed_facts
),
dimension_keys AS (
    SELECT *, count(key_value) OVER (PARTITION BY kind, key_value) AS copies
    FROM (SELECT 'cust_id' AS kind, cust_id AS key_value, raw_id,
                 [customer_name, email, phone, province, customer_segment, parent_cust_id] AS rest
          FROM typed_customers
          UNION ALL SELECT 'ord_id', ord_id, raw_id, [raw_date, order_priority, order_note]
          FROM typed_orders
          UNION ALL SELECT 'prod_id', prod_id, raw_id,
                           [product_name, product_category, list_price::VARCHAR]
          FROM typed_products
          UNION ALL SELECT 'ship_id', ship_id, raw_id, [raw_date, ship_mode, depot]
          FROM typed_shipments)
),
dated_rows AS (
    SELECT 'orders_dimen' AS table_name, raw_id, ord_id AS key_value, raw_date, dmy, mdy, ymd
    FROM typed_orders LEFT JOIN dates ON date_text = raw_date
    UNION ALL
    SELECT 'shipping_dimen', raw_id, ship_id, raw_date, dmy, mdy, ymd
    FROM typed_shipments LEFT JOIN dates ON date_text = raw_date
),

-- The published star: dimension rows with an unrepeated key, and the facts that match them.
star_customers AS (
    SELECT cust_id, customer_name, email, phone, province, customer_segment, parent_cust_id
    FROM typed_customers QUALIFY count(cust_id) OVER (PARTITION BY cust_id) = 1
),
star_orders AS (
    SELECT ord_id, order_date, order_priority, order_note
    FROM typed_orders QUALIFY count(ord_id) OVER (PARTITION BY ord_id) = 1
),
star_products AS (
    SELECT prod_id, product_name, product_category, list_price
    FROM typed_products QUALIFY count(prod_id) OVER (PARTITION BY prod_id) = 1
),
star_shipments AS (
    SELECT ship_id, ship_date, ship_mode, depot
    FROM typed_shipments QUALIFY count(ship_id) OVER (PARTITION BY ship_id) = 1
),
star_lines AS (
    FROM (SELECT cust_id, ord_id, prod_id, ship_id, order_quantity, discount, sales_amount
          FROM typed_facts)
    JOIN star_customers USING (cust_id) JOIN star_orders USING (ord_id)
    JOIN star_products USING (prod_id) JOIN star_shipments USING (ship_id)
),

-- What the feeds add to it.
order_verdicts AS (
    SELECT *, CASE WHEN ord_id IS NULL THEN 'no_key'
                   WHEN ord_id IN (SELECT ord_id FROM star_orders) THEN 'key_exists'
                   WHEN count(*) OVER (PARTITION BY ord_id) > 1 THEN 'repeated_key'
                   ELSE 'appended' END AS verdict
    FROM order_messages
),
shipment_verdicts AS (
    SELECT *, CASE WHEN ship_id IS NULL THEN 'no_key'
                   WHEN ship_id IN (SELECT ship_id FROM star_shipments) THEN 'key_exists'
                   WHEN count(*) OVER (PARTITION BY ship_id) > 1 THEN 'repeated_key'
                   ELSE 'appended' END AS verdict
    FROM shipment_messages
),
extended_orders AS (
    SELECT ord_id, order_date, false AS late_order FROM star_orders
    UNION ALL SELECT ord_id, order_date, true FROM order_verdicts WHERE verdict = 'appended'
),
extended_shipments AS (
    SELECT ship_id, ship_date, false AS late_shipment FROM star_shipments
    UNION ALL SELECT ship_id, ship_date, true FROM shipment_verdicts WHERE verdict = 'appended'
),
fact_verdicts AS (
    SELECT *, CASE WHEN NOT keyed THEN 'no_key'
                   WHEN cust_id NOT IN (SELECT cust_id FROM star_customers) THEN 'fk_1'
                   WHEN ord_id NOT IN (SELECT ord_id FROM extended_orders) THEN 'fk_2'
                   WHEN prod_id NOT IN (SELECT prod_id FROM star_products) THEN 'fk_3'
                   WHEN ship_id NOT IN (SELECT ship_id FROM extended_shipments) THEN 'fk_4'
                   ELSE 'appended' END AS verdict
    FROM fact_messages
),
customer_changes AS (
    SELECT *, coalesce(sent_at, received_at) AS changed_at,
           lower(change_kind) = 'delete' AS is_deleted
    FROM all_customers WHERE cust_id IS NOT NULL AND lower(change_kind) IN ('upsert', 'delete')
),
last_changes AS (
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY changed_at DESC, message_id DESC) = 1
),

-- The periods in which a customer exists with one province and segment.
moments AS (
    SELECT cust_id, changed_at,
           CASE WHEN NOT is_deleted THEN [province, customer_segment] END AS held
    FROM customer_changes
    QUALIFY message_id = max(message_id) OVER (PARTITION BY cust_id, changed_at)
    UNION ALL SELECT cust_id, NULL, [province, customer_segment] FROM star_customers
),
turns AS (
    FROM moments
    QUALIFY held IS DISTINCT FROM
            lag(held) OVER (PARTITION BY cust_id ORDER BY changed_at NULLS FIRST)
),
customer_periods AS (
    SELECT cust_id, (count(held) OVER timeline)::INTEGER AS version_no, held[1] AS province,
           held[2] AS customer_segment, changed_at AS valid_from,
           lead(changed_at) OVER timeline AS valid_to
    FROM turns
    WINDOW timeline AS (PARTITION BY cust_id ORDER BY changed_at NULLS FIRST)
    QUALIFY held IS NOT NULL
)
