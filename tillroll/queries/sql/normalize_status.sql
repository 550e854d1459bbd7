-- uses: order_rows
SELECT order_id, customer_id, product, raw_amount AS amount, raw_date AS order_date, status
FROM order_rows
WHERE delivery_id IS NULL
