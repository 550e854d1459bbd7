SELECT * REPLACE (
    nullif(nullif(email, ''), 'nan') AS email, nullif(nullif(region, ''), 'nan') AS region
)
FROM raw_customers
