-- uses: sales
SELECT order_year_month, coalesce(sum(money), 0)::DOUBLE AS total_revenue FROM sales GROUP BY ALL
