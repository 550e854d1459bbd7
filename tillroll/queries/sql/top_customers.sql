-- uses: customer_spend
SELECT customer_id, name, region, total_spend, last_order_date, churned
FROM customer_spend
ORDER BY total_spend DESC, customer_id
LIMIT 10
