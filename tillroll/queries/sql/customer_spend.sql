-- uses: buyer_totals, anchor_date
SELECT customer_id, name, region, order_rows, spend::DOUBLE AS total_spend, last_order_date,
       (anchor - last_order_date)::INTEGER AS days_inactive,
       coalesce(days_inactive > 90, false) AS churned
FROM (SELECT *, (FROM anchor_date) AS anchor FROM buyer_totals)
