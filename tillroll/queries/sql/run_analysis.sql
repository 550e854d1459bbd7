-- Holds as long as no id, product, category or region is itself a missing marker.
-- uses: monthly_revenue, read_report, category_performance, regional_analysis
SELECT report, position, label, total, average, order_count, customer_count, name, region,
       last_order_date, churned
FROM (
    SELECT 'monthly_revenue' AS report, row_number() OVER (ORDER BY order_year_month) AS position,
           order_year_month AS label, total_revenue AS total
    FROM monthly_revenue
    UNION ALL BY NAME
    SELECT 'top_customers' AS report,
           row_number() OVER (ORDER BY total_spend DESC, customer_id) AS position,
           customer_id AS label, total_spend AS total, name, region, last_order_date, churned
    FROM read_report
    UNION ALL BY NAME
    SELECT 'category_performance' AS report,
           row_number() OVER (ORDER BY total_revenue DESC, category) AS position,
           category AS label, total_revenue AS total, avg_order_value AS average, order_count
    FROM category_performance
    UNION ALL BY NAME
    SELECT 'regional_analysis' AS report, row_number() OVER (ORDER BY region) AS position,
           region AS label, total_revenue AS total, avg_revenue_per_customer AS average,
           order_count, customer_count
    FROM regional_analysis
)
