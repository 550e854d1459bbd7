-- uses: customer_rows
WITH RECURSIVE uses AS (
    SELECT *
    FROM (
        SELECT DISTINCT customer_id, email FROM customer_rows
        WHERE delivery_id IS NULL AND customer_id IS NOT NULL AND is_valid_email
    )
    QUALIFY count(*) OVER (PARTITION BY email) <= 10
), reach AS (
    SELECT customer_id, customer_id AS other FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, far.customer_id
    FROM reach JOIN uses AS near ON other = near.customer_id JOIN uses AS far USING (email)
)
SELECT customer_id, min(other) AS person_id, count(*) AS group_size FROM reach GROUP BY customer_id
