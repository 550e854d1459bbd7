-- The rows of raw_customers, with a null delivery_id, and of customer_feed: raw beside clean.
WITH source AS (
    SELECT *, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_feed)
), tidied AS (
    SELECT
        delivery_id, received_at, customer_id, name AS raw_name, email AS raw_email,
        region AS raw_region, signup_date AS raw_date,
        regexp_replace(source.name, padding, '', 'g') AS name,
        nullif(nullif(lower(regexp_replace(source.email, padding, '', 'g')), ''), 'nan') AS email,
        regexp_replace(region, padding, '', 'g') AS stripped_region,
        CASE WHEN regexp_full_match(source.signup_date, '\d{4}-\d\d?-\d\d?')
             THEN try_cast(source.signup_date AS DATE) END AS signup_date
    FROM source
)
SELECT
    *,
    coalesce(nullif(nullif(stripped_region, ''), 'nan'), 'Unknown') AS region,
    coalesce(regexp_matches(email, '@[^@]*\.[^@]*$'), false) AS is_valid_email,
    row_number() OVER (
        ORDER BY signup_date DESC NULLS LAST, name NULLS LAST, raw_email NULLS LAST,
                 stripped_region NULLS LAST
    ) AS precedence
FROM tidied
