-- uses: order_rows
SELECT order_id, customer_id, product, raw_amount AS amount, order_date, raw_status AS status,
       order_year_month
FROM order_rows
WHERE delivery_id IS NULL
