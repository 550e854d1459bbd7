-- uses: order_report
SELECT * FROM order_report ORDER BY total_spend DESC, customer_id LIMIT 10
