-- uses: customer_rows
SELECT customer_id, name, email, region, signup_date, is_valid_email
FROM customer_rows
WHERE delivery_id IS NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id)
