-- uses: filled_orders
SELECT delivery_id, received_at, order_id, customer_id, product, amount, order_date, status,
       order_year_month, (received_at::DATE - order_date)::INTEGER AS days_late,
       coalesce(days_late > 7, false) AS is_late
FROM filled_orders
WHERE delivery_id IS NOT NULL
