-- uses: join_customers
SELECT * FROM join_customers LEFT JOIN raw_products ON product = product_name
