-- uses: customer_rows
SELECT customer_id, signup_date AS valid_from, lead(signup_date) OVER versions AS valid_to,
       (row_number() OVER versions)::INTEGER AS version_no, name, email, region
FROM (
    SELECT * FROM customer_rows
    WHERE delivery_id IS NULL AND customer_id IS NOT NULL AND signup_date IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id, signup_date)
)
WINDOW versions AS (PARTITION BY customer_id ORDER BY signup_date)
