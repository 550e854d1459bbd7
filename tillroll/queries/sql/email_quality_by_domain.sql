-- uses: clean_customers
SELECT
    CASE WHEN contains(email, '@') THEN string_split(email, '@')[-1] END AS domain,
    count(*) AS customer_count, count(*) FILTER (is_valid_email) AS valid_count,
    count(*) - count(email) AS missing_count, count(DISTINCT email) AS address_count,
    count(*) FILTER (holders > 1) AS shared_count
FROM (SELECT *, count(email) OVER (PARTITION BY email) AS holders FROM clean_customers)
GROUP BY domain
