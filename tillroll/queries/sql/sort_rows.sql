-- uses: customer_spend
SELECT customer_id, name, total_spend,
       row_number() OVER (ORDER BY name COLLATE en NULLS LAST, total_spend DESC, customer_id)
           AS position
FROM customer_spend
