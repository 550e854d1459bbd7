-- uses: customer_spend, customer_identity_groups
SELECT
    coalesce(person_id, customer_id) AS person_id, count(*) AS buying_accounts,
    count(*) FILTER (churned) AS churned_accounts,
    sum(total_spend::DECIMAL(24, 4))::DOUBLE AS total_spend,
    max(last_order_date) AS last_order_date,
    coalesce(min(days_inactive) > 90, false) AS churned
FROM customer_spend LEFT JOIN customer_identity_groups USING (customer_id)
GROUP BY 1
