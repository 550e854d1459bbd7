-- uses: missing_markers
SELECT
    CASE WHEN order_id NOT IN (FROM missing_markers) THEN order_id END AS order_id,
    CASE WHEN customer_id NOT IN (FROM missing_markers) THEN customer_id END AS customer_id,
    CASE WHEN product NOT IN (FROM missing_markers) THEN product END AS product,
    CASE WHEN isfinite(amount) THEN amount END AS amount,
    CASE WHEN order_date NOT IN (FROM missing_markers) THEN order_date END AS order_date,
    CASE WHEN status NOT IN (FROM missing_markers) THEN status END AS status
FROM raw_orders
