SELECT *, NULL::BIGINT AS delivery_id FROM raw_orders ANTI JOIN order_feed USING (order_id)
UNION ALL
SELECT order_id, customer_id, product, amount, order_date, status, delivery_id
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, delivery_id DESC) = 1
