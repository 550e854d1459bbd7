-- uses: current_orders, clean_customers
SELECT row_number() OVER (ORDER BY coalesce(sum(money), 0) DESC, customer_id)::INTEGER AS position,
       customer_id, name, region, coalesce(sum(money), 0)::DOUBLE AS total_spend,
       max(order_date) AS last_order_date
FROM current_orders LEFT JOIN clean_customers USING (customer_id)
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY customer_id, name, region
QUALIFY position <= 10
