-- uses: null_profile, clean_orders
SELECT 'orders' AS table_name, column_name, max(row_count) OVER () AS rows_before, rows_after,
       rows_before - rows_after AS rows_removed, coalesce(null_count, 0) AS nulls_before,
       nulls_after
FROM (
    UNPIVOT (SELECT count(*) AS rows_after, count(*) - count(COLUMNS(*)) FROM clean_orders)
    ON COLUMNS(* EXCLUDE (rows_after)) INTO NAME column_name VALUE nulls_after
)
LEFT JOIN null_profile USING (column_name)
