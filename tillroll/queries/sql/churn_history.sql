-- uses: purchases
WITH calendar AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM purchases
), states AS (
    SELECT month_end, month_end - max(order_date) > 90 AS churned,
           lag(month_end - max(order_date) > 90)
               OVER (PARTITION BY customer_id ORDER BY month_end) AS was
    FROM calendar JOIN purchases ON order_date <= month_end
    GROUP BY month_end, customer_id
)
SELECT
    month_end,
    count(*) FILTER (NOT churned) AS active_customers,
    count(*) FILTER (churned) AS churned_customers,
    count(*) FILTER (was IS NULL) AS new_customers,
    count(*) FILTER (churned AND NOT was) AS newly_churned,
    count(*) FILTER (was AND NOT churned) AS won_back
FROM states
GROUP BY month_end
