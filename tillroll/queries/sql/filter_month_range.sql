-- uses: clean_orders
SELECT * FROM clean_orders WHERE order_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
