SELECT * FROM customer_periods
