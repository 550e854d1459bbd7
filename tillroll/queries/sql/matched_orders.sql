-- The rows of raw_orders, and whether their customer and product exist.
-- uses: order_rows
SELECT *,
       coalesce(customer_id IN (SELECT customer_id FROM raw_customers), false) AS has_customer,
       coalesce(product IN (SELECT product_name FROM raw_products), false) AS has_product
FROM order_rows
WHERE delivery_id IS NULL
