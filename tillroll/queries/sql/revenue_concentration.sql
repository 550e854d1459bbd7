-- uses: buyer_totals
SELECT
    customer_id, position, spend::DOUBLE AS total_spend,
    through::DOUBLE / everyone::DOUBLE AS cumulative_share,
    CASE WHEN (through - spend) * 100 < everyone * 80 THEN 'A'
         WHEN (through - spend) * 100 < everyone * 95 THEN 'B' ELSE 'C' END AS tier
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(spend) OVER ranking AS through,
           sum(spend) OVER () AS everyone
    FROM buyer_totals
    WHERE spend > 0
    WINDOW ranking AS (ORDER BY spend DESC, customer_id)
)
