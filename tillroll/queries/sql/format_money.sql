-- uses: rupee_texts
SELECT customer_id, order_rows, shown AS total_spend
FROM customer_spend JOIN rupee_texts ON customer_spend.total_spend = figure
