-- uses: clean_orders
SELECT * FROM clean_orders WHERE status = 'completed'
