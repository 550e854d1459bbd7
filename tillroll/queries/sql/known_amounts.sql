SELECT order_id, customer_id, product, amount
FROM raw_orders
WHERE (order_id IS NOT NULL OR customer_id IS NOT NULL) AND product IS NOT NULL AND isfinite(amount)
