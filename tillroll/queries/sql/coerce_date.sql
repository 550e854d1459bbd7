SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(signup_date, '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d\S*)?')
            AND try_cast(signup_date AS TIMESTAMP) IS NOT NULL
        THEN regexp_extract(signup_date, '^[\d-]+')::DATE
    END AS signup_date
)
FROM raw_customers
