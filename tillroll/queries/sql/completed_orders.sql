-- uses: clean_orders
SELECT *, amount::DECIMAL(24, 4) AS money FROM clean_orders WHERE status = 'completed'
