-- uses: label_report, rupee_texts
SELECT
    customer_id,
    row_number() OVER (ORDER BY s.name COLLATE en NULLS LAST, total_spend DESC, customer_id)
        AS position,
    l.name AS name_label, l.region AS region_label, shown AS spend_text, l.churned AS churn_label
FROM customer_spend AS s
JOIN label_report AS l USING (customer_id)
JOIN rupee_texts ON total_spend = figure
WHERE contains(lower(s.name), 'coast') OR contains(lower(s.region), 'coast')
