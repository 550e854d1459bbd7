-- uses: order_rows
SELECT order_id, pending_since,
       min(received_at) FILTER (status <> 'pending' AND received_at >= pending_since) AS settled_at
FROM (
    SELECT *, min(received_at) FILTER (status = 'pending') OVER (PARTITION BY order_id)
              AS pending_since
    FROM order_rows
    WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL AND known_status
)
WHERE pending_since + INTERVAL 72 HOUR < (SELECT max(received_at) FROM order_feed)
GROUP BY order_id, pending_since
HAVING settled_at IS NULL OR settled_at > pending_since + INTERVAL 72 HOUR
