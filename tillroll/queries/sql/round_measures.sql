-- uses: order_report
SELECT * REPLACE (round_even(round(total_spend * 10000) / 100, 0) / 100 AS total_spend)
FROM order_report
