-- uses: matched_orders
SELECT
    count(*) AS order_rows,
    count(*) FILTER (NOT has_customer) AS no_customer,
    count(*) FILTER (customer_id IS NULL) AS anonymous,
    count(*) FILTER (NOT has_product) AS no_product,
    count(*) FILTER (NOT has_customer AND NOT has_product) AS no_match
FROM matched_orders
WHERE kept
