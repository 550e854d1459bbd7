-- uses: customer_rows
SELECT customer_id, name, raw_email AS email, stripped_region AS region, signup_date
FROM customer_rows
WHERE delivery_id IS NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id)
