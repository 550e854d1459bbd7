-- The kept order rows, with missing amounts filled from the medians of raw_orders.
-- uses: order_rows, known_amounts
SELECT order_rows.*, median_amount, coalesce(known_amount, median_amount) AS amount,
       amount::DECIMAL(24, 4) AS money
FROM order_rows
LEFT JOIN (SELECT product, median(amount) AS median_amount FROM known_amounts GROUP BY product)
    USING (product)
WHERE kept
