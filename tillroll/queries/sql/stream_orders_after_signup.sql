-- uses: order_rows
SELECT c.delivery_id AS customer_delivery_id, o.delivery_id AS order_delivery_id, customer_id,
       order_id, status,
       (epoch_us(o.received_at) - epoch_us(c.received_at)) // 1000000 AS seconds_after
FROM customer_feed AS c JOIN order_rows AS o USING (customer_id)
WHERE o.received_at BETWEEN c.received_at AND c.received_at + INTERVAL 72 HOUR
