SELECT * REPLACE (coalesce(region, 'Unknown') AS region) FROM raw_customers
