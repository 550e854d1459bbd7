-- uses: monthly_revenue
WITH calendar AS (
    SELECT strftime(unnest(generate_series(
        date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH
    )), '%Y-%m') AS order_year_month
    FROM sales
), gapless AS (
    SELECT order_year_month, coalesce(total_revenue, 0) AS total_revenue
    FROM calendar LEFT JOIN monthly_revenue USING (order_year_month)
)
SELECT *, sum(total_revenue) OVER months AS running_revenue,
       total_revenue / nullif(lag(total_revenue) OVER months, 0) AS month_ratio,
       total_revenue / nullif(lag(total_revenue, 12) OVER months, 0) AS year_ratio
FROM gapless
WINDOW months AS (ORDER BY order_year_month)
