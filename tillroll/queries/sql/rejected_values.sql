-- uses: order_rows
SELECT 'order_date' AS column_name, raw_date AS value, count(*) AS row_count
FROM order_rows
WHERE delivery_id IS NULL AND kept AND raw_date IS NOT NULL AND order_date IS NULL
GROUP BY raw_date
UNION ALL
SELECT 'status', status, count(*)
FROM order_rows
WHERE delivery_id IS NULL AND kept AND NOT known_status
GROUP BY status
