SELECT *, coalesce(regexp_matches(email, '@[^@]*\.[^@]*$'), false) AS is_valid_email
FROM raw_customers
