-- uses: top_customers, missing_markers
SELECT * REPLACE (CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS name)
FROM top_customers
