-- uses: completed_orders, sales
SELECT
    order_year_month,
    ordered::DOUBLE AS order_revenue,
    (coalesce(sum(money), 0) - ordered)::DOUBLE AS fanout_revenue,
    coalesce(sum(money), 0)::DOUBLE AS reported_revenue,
    coalesce(sum(money) FILTER (category IS NOT NULL), 0)::DOUBLE AS category_revenue,
    coalesce(sum(money) FILTER (category IS NULL), 0)::DOUBLE AS no_category_revenue,
    coalesce(sum(money) FILTER (region IS NOT NULL), 0)::DOUBLE AS region_revenue,
    coalesce(sum(money) FILTER (region IS NULL), 0)::DOUBLE AS no_region_revenue
FROM sales
JOIN (
    SELECT order_year_month, coalesce(sum(money), 0) AS ordered FROM completed_orders GROUP BY ALL
) USING (order_year_month)
GROUP BY order_year_month, ordered
