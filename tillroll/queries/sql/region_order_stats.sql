-- uses: sales
SELECT region, count(order_id) AS order_count, coalesce(sum(money), 0)::DOUBLE AS total_revenue
FROM sales
WHERE region IS NOT NULL
GROUP BY region
