-- uses: zero_fill
SELECT *, round_even(round(total_revenue * 10000) / (100 * nullif(customer_count, 0)), 0) / 100
          AS avg_revenue_per_customer
FROM zero_fill
