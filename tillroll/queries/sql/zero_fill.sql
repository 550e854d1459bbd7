-- uses: join_region_stats
SELECT * REPLACE (
    coalesce(order_count, 0) AS order_count, coalesce(total_revenue, 0) AS total_revenue
)
FROM join_region_stats
