-- uses: region_customer_counts, region_order_stats
SELECT * FROM region_customer_counts LEFT JOIN region_order_stats USING (region)
