-- uses: clean_orders
SELECT * FROM clean_orders LEFT JOIN raw_products ON product = product_name
