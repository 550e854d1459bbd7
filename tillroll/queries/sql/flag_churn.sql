-- uses: customer_spend
SELECT customer_id, last_order_date, churned FROM customer_spend
