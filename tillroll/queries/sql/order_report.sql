-- uses: customer_spend
SELECT customer_id, order_rows, total_spend
FROM customer_spend
ORDER BY total_spend DESC, customer_id
