-- uses: matched_orders
SELECT
    order_id, customer_id, product, raw_amount AS amount, raw_date AS order_date,
    raw_status AS status,
    concat_ws(
        ',',
        CASE WHEN order_id IS NULL THEN 'no_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'no_customer_id'
             WHEN NOT has_customer THEN 'unknown_customer' END,
        CASE WHEN NOT has_product THEN 'unknown_product' END,
        CASE WHEN known_amount IS NULL THEN 'no_amount' END,
        CASE WHEN matched_orders.order_date IS NULL THEN 'bad_date' END,
        CASE WHEN NOT known_status THEN 'unknown_status' END
    ) AS reasons,
    kept AS recoverable
FROM matched_orders
WHERE reasons <> ''
