-- uses: known_amounts
WITH centred AS (
    SELECT *, median(units) OVER (PARTITION BY product) AS centre
    FROM (SELECT *, round(amount * 10000) AS units FROM known_amounts)
    QUALIFY count(*) OVER (PARTITION BY product) >= 10
)
SELECT order_id, customer_id, product, units / 10000 AS amount, centre / 10000 AS median_amount,
       spread / 10000 AS median_deviation
FROM (SELECT *, median(abs(units - centre)) OVER (PARTITION BY product) AS spread FROM centred)
WHERE spread > 0 AND abs(units - centre) > 50 * spread
