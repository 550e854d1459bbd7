-- uses: sales
SELECT customer_id, name, region, count(*) AS order_rows, coalesce(sum(money), 0) AS spend,
       max(order_date) AS last_order_date
FROM sales
WHERE customer_id IS NOT NULL
GROUP BY ALL
