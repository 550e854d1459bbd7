-- uses: add_year_month
SELECT * EXCLUDE (order_year_month) FROM add_year_month
