WITH pairs (rule_name, key_value, partner, lines) AS (
    SELECT 'order_customer', ord_id, cust_id, count(*) FROM typed_facts GROUP BY ALL
    UNION ALL SELECT 'shipment_order', ship_id, ord_id, count(*) FROM typed_facts GROUP BY ALL
)
SELECT rule_name, key_value, count(*) AS partner_count, sum(lines)::BIGINT AS fact_rows,
       first(partner ORDER BY lines DESC, partner) AS main_partner,
       (sum(lines) - max(lines))::BIGINT AS stray_rows
FROM pairs WHERE key_value IS NOT NULL AND partner IS NOT NULL
GROUP BY rule_name, key_value HAVING count(*) > 1
