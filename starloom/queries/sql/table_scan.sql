SELECT * FROM market_fact
