-- uses: order_rows
SELECT
    delivery_id, order_id, received_at, lag(status) OVER steps AS from_status, status AS to_status,
    (epoch_us(received_at) - epoch_us(lag(received_at) OVER steps)) // 1000000
        AS seconds_in_previous
FROM (
    SELECT * FROM order_rows
    WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY received_at, delivery_id)
)
WINDOW steps AS (PARTITION BY order_id ORDER BY received_at, delivery_id)
