-- uses: monthly_revenue
SELECT *
FROM (VALUES ('2024-04', '2025-03'), ('2025-07', ''), ('', '2023-06'), ('', ''))
    AS ranges(from_month, to_month)
JOIN monthly_revenue
    ON order_year_month >= from_month AND (to_month = '' OR order_year_month <= to_month)
