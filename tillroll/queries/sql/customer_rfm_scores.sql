-- uses: customer_spend
SELECT
    customer_id, last_order_date, order_rows, total_spend,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // buyers)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_rows) - 1) // buyers)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // buyers)::INTEGER AS spend_score
FROM (SELECT *, count(*) OVER () AS buyers FROM customer_spend WHERE last_order_date IS NOT NULL)
