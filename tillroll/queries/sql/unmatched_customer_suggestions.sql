-- uses: clean_orders
WITH spellings AS (
    SELECT customer_id, bool_or(known) AS known, lower(regexp_replace(
        customer_id, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    )) AS spelling
    FROM (
        SELECT customer_id, true AS known FROM raw_customers
        UNION ALL
        SELECT customer_id, false FROM clean_orders
    )
    GROUP BY customer_id
), candidates AS (
    SELECT *, min(customer_id) FILTER (known) OVER alike AS suggested_id,
           count(*) FILTER (known) OVER alike AS candidate_count
    FROM spellings
    WINDOW alike AS (PARTITION BY spelling)
)
SELECT customer_id, count(*) AS order_rows,
       coalesce(sum(amount::DECIMAL(24, 4)) FILTER (status = 'completed'), 0)::DOUBLE
           AS completed_revenue,
       suggested_id, candidate_count
FROM clean_orders JOIN candidates USING (customer_id)
WHERE NOT known
GROUP BY customer_id, suggested_id, candidate_count
