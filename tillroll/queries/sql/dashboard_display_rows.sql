-- uses: top_customers, label_report, rupee_texts
WITH labelled AS (
    SELECT 'top_customers' AS report, customer_id AS row_key, l.name AS label,
           l.region AS region_label, l.churned AS churn_label, total_spend AS total, NULL AS average
    FROM top_customers JOIN label_report AS l USING (customer_id)
    UNION ALL
    SELECT 'category_performance', category, if(category = '', 'Unknown', category), NULL, NULL,
           total_revenue, avg_order_value
    FROM category_performance
    UNION ALL
    SELECT 'regional_analysis', region, region, NULL, NULL, total_revenue, avg_revenue_per_customer
    FROM regional_analysis
)
SELECT report, row_key, label, region_label, churn_label, totals.shown AS total_text,
       CASE WHEN report <> 'top_customers' THEN coalesce(averages.shown, '—') END AS average_text
FROM labelled
LEFT JOIN rupee_texts AS totals ON total = totals.figure
LEFT JOIN rupee_texts AS averages ON average = averages.figure
