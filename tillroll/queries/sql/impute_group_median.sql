-- uses: filled_orders
SELECT order_id, customer_id, product, amount, raw_date AS order_date, raw_status AS status
FROM filled_orders
WHERE delivery_id IS NULL
