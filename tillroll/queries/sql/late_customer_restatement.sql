-- uses: sales, upsert_customers
SELECT sales.region AS region_before, upsert_customers.region AS region_after,
       count(order_id) AS order_count, coalesce(sum(money), 0)::DOUBLE AS total_revenue
FROM sales LEFT JOIN upsert_customers USING (customer_id)
GROUP BY ALL
