-- uses: clean_orders
SELECT max(order_date) AS anchor FROM clean_orders
