-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS buyers FROM basket_items)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS customers_both,
    a.buyers AS customers_a, b.buyers AS customers_b,
    count(*) * (SELECT count(DISTINCT customer_id) FROM basket_items) / (a.buyers * b.buyers)
        AS lift
FROM counted AS a JOIN counted AS b ON a.customer_id = b.customer_id AND a.product < b.product
WHERE a.buyers >= 5 AND b.buyers >= 5
GROUP BY a.product, b.product, a.buyers, b.buyers
HAVING count(*) >= 5
