-- uses: completed_orders
WITH repeated AS (
    SELECT product_name, count(*) AS catalog_rows, count(DISTINCT category) AS category_count
    FROM raw_products
    WHERE product_name IS NOT NULL
    GROUP BY product_name
    HAVING count(*) > 1
)
SELECT product_name, catalog_rows, category_count, count(product) AS completed_rows,
       count(product) * (catalog_rows - 1) AS extra_rows,
       coalesce(sum(money), 0)::DOUBLE * (catalog_rows - 1) AS extra_revenue
FROM repeated LEFT JOIN completed_orders ON product = product_name
GROUP BY product_name, catalog_rows, category_count
