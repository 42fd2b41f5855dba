SELECT 'ck_quantity' AS constraint_name, * FROM market_fact WHERE order_quantity <= 0
UNION ALL SELECT 'ck_discount', * FROM market_fact WHERE discount < 0 OR discount > 1
UNION ALL SELECT 'ck_amount', * FROM market_fact WHERE sales_amount < 0
