-- The display text of every figure that the dashboard shows.
-- uses: customer_spend, category_performance, regional_analysis
WITH figures AS (
    SELECT total_spend AS figure FROM customer_spend
    UNION SELECT unnest([total_revenue, avg_order_value]) FROM category_performance
    UNION SELECT unnest([total_revenue, avg_revenue_per_customer]) FROM regional_analysis
)
SELECT
    figure,
    '₹' || if(round(figure) < 0, '-', '') || reverse(
        array_to_string([digits[:3]] || regexp_extract_all(digits[4:], '\d\d?'), ',')
    ) AS shown
FROM (SELECT figure, reverse(abs(round(figure))::BIGINT::VARCHAR) AS digits FROM figures)
WHERE figure IS NOT NULL
