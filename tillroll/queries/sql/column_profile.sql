WITH texts AS (
    SELECT 'raw_orders' AS table_name,
           unnest(['order_id', 'customer_id', 'product', 'order_date', 'status']) AS column_name,
           unnest([order_id, customer_id, product, order_date, status]) AS cell
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', unnest(['customer_id', 'name', 'email', 'region', 'signup_date']),
           unnest([customer_id, name, email, region, signup_date])
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', unnest(['product_id', 'product_name', 'category']),
           unnest([product_id, product_name, category])
    FROM raw_products
), numbers AS (
    SELECT 'raw_orders' AS table_name, 'amount' AS column_name,
           if(isnan(amount), NULL, amount) AS cell
    FROM raw_orders
    UNION ALL
    SELECT 'raw_products', 'unit_price', if(isnan(unit_price), NULL, unit_price) FROM raw_products
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, count(*) FILTER (bare = '') AS blank_count,
       count(*) FILTER (bare NOT IN ('', cell)) AS padded_count,
       max(length(cell))::INTEGER AS max_length
FROM (
    SELECT *,
        regexp_replace(cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare
    FROM texts
)
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, count(*), count(*) - count(cell), count(DISTINCT cell),
       NULL, NULL, NULL
FROM numbers
GROUP BY table_name, column_name
