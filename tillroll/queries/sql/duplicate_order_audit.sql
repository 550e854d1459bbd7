-- uses: clean_orders
SELECT
    order_id, count(*) AS row_count,
    count(DISTINCT (customer_id, product, amount, order_date, status)) AS version_count,
    count(*) FILTER (status = 'completed') AS completed_rows,
    coalesce(sum(earned) - max(earned), 0)::DOUBLE AS excess_revenue
FROM (SELECT *, if(status = 'completed', amount::DECIMAL(24, 4), NULL) AS earned FROM clean_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
