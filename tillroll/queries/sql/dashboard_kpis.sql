-- uses: monthly_revenue, top_customers
SELECT
    (SELECT coalesce(sum(money), 0)::DOUBLE FROM sales) AS total_revenue,
    (SELECT count(*) FROM monthly_revenue) AS revenue_months,
    first(name ORDER BY total_spend DESC, customer_id) AS top_name,
    max(total_spend) AS top_spend,
    count(*) FILTER (churned) AS churned_count
FROM top_customers
