-- uses: customer_rows
SELECT customer_id, name, email, region, signup_date, is_valid_email,
       count(*) OVER customer AS delivery_count, max(received_at) OVER customer AS last_received_at
FROM customer_rows
WHERE delivery_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY precedence = min(precedence) OVER customer
