-- uses: customer_rows
SELECT customer_id, raw_name AS name, email, raw_region AS region, raw_date AS signup_date
FROM customer_rows
WHERE delivery_id IS NULL
