SELECT column_name, row_count, null_count
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM raw_orders)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
