-- uses: clean_customers
WITH merged AS (
    SELECT customer_id, name, email, region, signup_date, is_valid_email
    FROM customer_rows
    QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id)
)
SELECT merged.*,
       CASE WHEN stored.region IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change
FROM merged
LEFT JOIN clean_customers AS stored ON merged.customer_id IS NOT DISTINCT FROM stored.customer_id
