-- uses: top_customers
WITH ranked AS (
    SELECT *, [
        row_number() OVER (ORDER BY name COLLATE en NULLS LAST, -total_spend, customer_id),
        row_number() OVER (ORDER BY name COLLATE en DESC NULLS LAST, -total_spend, customer_id),
        row_number() OVER (ORDER BY region COLLATE en NULLS LAST, -total_spend, customer_id),
        row_number() OVER (ORDER BY region COLLATE en DESC NULLS LAST, -total_spend, customer_id),
        row_number() OVER (ORDER BY total_spend, customer_id),
        row_number() OVER (ORDER BY total_spend DESC, customer_id)
    ] AS positions
    FROM top_customers
)
SELECT
    unnest(['name', 'name', 'region', 'region', 'total_spend', 'total_spend']) AS sort_column,
    unnest([true, false, true, false, true, false]) AS ascending,
    unnest(positions) AS position, customer_id, name, region, total_spend
FROM ranked
