-- uses: customer_rows
SELECT customer_id, raw_name AS name, raw_email AS email, raw_region AS region, signup_date
FROM customer_rows
WHERE delivery_id IS NULL
