SELECT * FROM raw_orders WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
