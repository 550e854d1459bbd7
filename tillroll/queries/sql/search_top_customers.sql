-- uses: top_customers
SELECT search_text, customer_id, name, region, total_spend, churned
FROM (VALUES (''), ('COAST'), ('ar'), ('É'), ('%')) AS searches(search_text)
JOIN top_customers
    ON contains(lower(coalesce(name, '')), lower(search_text))
    OR contains(lower(coalesce(region, '')), lower(search_text))
