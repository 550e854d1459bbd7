-- uses: completed_orders
SELECT DISTINCT customer_id, product
FROM completed_orders
WHERE customer_id IS NOT NULL AND product IN (SELECT product_name FROM raw_products)
