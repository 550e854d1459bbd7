-- uses: sales, current_orders
WITH merged AS (
    SELECT * FROM filled_orders ANTI JOIN order_feed USING (order_id) WHERE delivery_id IS NULL
    UNION ALL
    SELECT * FROM current_orders
), refilled AS (
    SELECT product, status, order_year_month, coalesce(
        known_amount, if(product IS NULL, NULL, median(known_amount) OVER (PARTITION BY product))
    )::DECIMAL(24, 4) AS money
    FROM merged
), restated AS (
    SELECT order_year_month, coalesce(sum(money), 0) AS later
    FROM refilled LEFT JOIN raw_products ON product = product_name
    WHERE status = 'completed'
    GROUP BY order_year_month
)
SELECT order_year_month, earlier::DOUBLE AS revenue_before, later::DOUBLE AS revenue_after,
       (coalesce(later, 0) - coalesce(earlier, 0))::DOUBLE AS difference
FROM (SELECT order_year_month, coalesce(sum(money), 0) AS earlier FROM sales GROUP BY ALL)
FULL JOIN restated USING (order_year_month)
