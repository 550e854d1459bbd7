-- uses: clean_customers
SELECT region, count(DISTINCT customer_id) AS customer_count FROM clean_customers GROUP BY region
