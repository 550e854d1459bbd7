-- uses: customer_spend
SELECT customer_id, coalesce(nullif(name, ''), '—') AS name,
       coalesce(nullif(region, ''), '—') AS region, if(churned, 'Churned', 'Active') AS churned
FROM customer_spend
