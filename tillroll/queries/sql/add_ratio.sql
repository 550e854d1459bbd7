-- uses: order_report
SELECT *, round_even(round(total_spend * 10000) / (100 * order_rows), 0) / 100 AS avg_spend
FROM order_report
