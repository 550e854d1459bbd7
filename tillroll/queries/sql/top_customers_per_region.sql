-- uses: customer_spend
SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY total_spend DESC, customer_id)::INTEGER
        AS position,
    customer_id, name, total_spend, churned,
    total_spend / nullif(sum(total_spend::DECIMAL(24, 4)) OVER (PARTITION BY region), 0)
        AS region_share
FROM customer_spend
WHERE region IS NOT NULL
QUALIFY position <= 10
