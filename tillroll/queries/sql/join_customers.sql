-- uses: clean_orders, clean_customers
SELECT clean_orders.*, clean_customers.* EXCLUDE (customer_id)
FROM clean_orders
LEFT JOIN clean_customers ON clean_orders.customer_id = clean_customers.customer_id
