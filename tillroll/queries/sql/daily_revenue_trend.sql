-- uses: sales
WITH located AS (
    SELECT * FROM sales WHERE region IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT region, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM located
    ))::DATE AS order_date
    FROM (SELECT DISTINCT region FROM located)
), daily AS (
    SELECT region, order_date, coalesce(sum(money), 0) AS money
    FROM calendar LEFT JOIN located USING (region, order_date)
    GROUP BY region, order_date
)
SELECT
    region, order_date, money::DOUBLE AS revenue,
    avg(money) OVER (PARTITION BY region ORDER BY order_date ROWS 6 PRECEDING)::DOUBLE AS avg_7d,
    avg(money) OVER (PARTITION BY region ORDER BY order_date ROWS 27 PRECEDING)::DOUBLE AS avg_28d,
    sum(money)
        OVER (PARTITION BY region, date_trunc('month', order_date) ORDER BY order_date)::DOUBLE
        AS month_to_date
FROM daily
