-- uses: order_rows
SELECT
    date_trunc('hour', received_at) - to_hours(back) AS window_start,
    count(*) AS delivery_count,
    count(*) FILTER (NOT kept) AS unrecoverable_count,
    count(*) - count(known_amount) AS missing_amount_count,
    count(*) - count(order_date) AS bad_date_count,
    count(*) FILTER (NOT known_status) AS unknown_status_count
FROM (SELECT *, unnest(range(6)) AS back FROM order_rows WHERE delivery_id IS NOT NULL)
GROUP BY window_start
