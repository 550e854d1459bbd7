-- uses: sales
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product)::INTEGER AS position,
    product, revenue::DOUBLE AS total_revenue, order_count,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT category, product, coalesce(sum(money), 0) AS revenue, count(order_id) AS order_count
    FROM sales
    WHERE category IS NOT NULL
    GROUP BY category, product
)
QUALIFY position <= 5
