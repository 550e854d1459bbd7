SELECT DISTINCT order_id, customer_id, product, amount, order_date, status FROM order_feed
