-- uses: basket_items
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT customer_id) FROM basket_items
), held AS (
    SELECT customer_id, [product] AS products
    FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY product) * 200 >= greatest(4000, (FROM baskets))
    UNION ALL
    SELECT customer_id, list_append(products, product)
    FROM held JOIN basket_items USING (customer_id)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) * 200 >= greatest(4000, (FROM baskets))
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS customer_count,
       count(*) / (FROM baskets) AS support
FROM held
GROUP BY products
