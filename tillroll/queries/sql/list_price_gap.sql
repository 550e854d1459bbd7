-- uses: sales
SELECT order_year_month, category, count(*) AS order_rows,
       count(*) FILTER (money < price) AS below_list_rows,
       sum(greatest(price - money, 0))::DOUBLE AS shortfall,
       median(money::DOUBLE / price::DOUBLE) AS median_ratio
FROM (
    SELECT *, try_cast(unit_price AS DECIMAL(24, 4)) AS price
    FROM sales
    WHERE amount > 0 AND unit_price > 0 AND isfinite(unit_price)
)
GROUP BY order_year_month, category
