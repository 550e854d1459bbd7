-- Quotients of whole ten-thousandths by whole numbers are exact at a half, so round_even is safe.
-- uses: sales
SELECT
    category,
    round_even((coalesce(sum(money), 0) * 10000)::BIGINT / 100, 0) / 100 AS total_revenue,
    round_even((sum(money) * 10000)::BIGINT / (100 * count(money)), 0) / 100 AS avg_order_value,
    count(order_id) AS order_count
FROM sales
WHERE category IS NOT NULL
GROUP BY category
