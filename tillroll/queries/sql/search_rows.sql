-- uses: clean_customers
SELECT *
FROM clean_customers
WHERE contains(lower(name), 'coast') OR contains(lower(region), 'coast')
