-- The rows of raw_orders, with a null delivery_id, and of order_feed: raw values beside typed ones.
WITH source AS (
    SELECT
        delivery_id, received_at, order_id, customer_id, product, amount AS raw_amount,
        order_date AS raw_date, status AS raw_status,
        regexp_replace(status, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS word
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_feed)
)
SELECT
    * EXCLUDE (word),
    order_id IS NOT NULL OR customer_id IS NOT NULL AS kept,
    CASE WHEN isfinite(raw_amount) THEN raw_amount END AS known_amount,
    CASE WHEN raw_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(raw_date, '%Y-%m-%d')
         WHEN raw_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(raw_date, '%d/%m/%Y')
         WHEN raw_date SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(raw_date, '%m-%d-%Y')
    END::DATE AS order_date,
    CASE WHEN word IS NULL OR word = 'in progress' THEN 'pending'
         WHEN word IN ('done', 'complete', 'finished') THEN 'completed'
         WHEN word IN ('canceled', 'cancel') THEN 'cancelled'
         WHEN word = 'refund' THEN 'refunded'
         WHEN lower(word) IN ('completed', 'pending', 'cancelled', 'refunded') THEN lower(word)
         ELSE word
    END AS status,
    status IN ('completed', 'pending', 'cancelled', 'refunded') AS known_status,
    coalesce(strftime(order_date, '%Y-%m'), 'NaT') AS order_year_month
FROM source
