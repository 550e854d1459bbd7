"""Apply audit corrections to the orders and the product catalogue, and restate the reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.jobs.refresh import write_reports
from tillroll.jobs.together import run_together
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import first_per_key
from tillroll.operators.screening import flag_bloom_candidates
from tillroll.operators.sizing import TASK_ROWS, measured
from tillroll.plans import reports
from tillroll.plans.audits import unmatched_customer_suggestions
from tillroll.plans.products import unmatched_product_suggestions
from tillroll.schemas import CLEAN_ORDERS
from tillroll.sources.csv_files import csv_path, write_csv
from tillroll.sources.folders import materialize

_REPAIRED_COLUMNS = ("customer_id", "product")


def repair_and_restate(
    orders: DataFrame, customers: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Write reports from the repaired tables; return each row's total and rank before and after.

    Mistyped customer ids and products are replaced with their suggested values, identical rows of
    an order are deduplicated, and the catalogue is deduplicated by name, keeping the category that
    sorts first. The results are written to `orders_repaired` and `products_repaired`. Changed and
    dropped rows are written with their old values and the reason to `order_repairs` and
    `product_repairs`. The inputs are not modified.
    """
    orders, customers = materialize(orders, compression="zstd"), materialize(customers)
    repaired_orders, order_repairs = _deduplicate_orders(
        _apply_suggestions(orders, customers, products)
    )
    order_by = [
        F.asc_nulls_last(name) for name in ("category", "product_id", "unit_price")
    ]
    catalogue = materialize(first_per_key(products, ["product_name"], order_by))
    dropped_products = products.exceptAll(catalogue).withColumn(
        "reason", F.lit("repeated_name")
    )
    steps = [
        lambda: reports.all_reports(orders, customers, products),
        lambda: write_reports(
            reports.all_reports(repaired_orders, customers, catalogue), out_dir
        ),
        lambda: write_csv(repaired_orders, csv_path(out_dir, "orders_repaired")),
        lambda: write_csv(catalogue, csv_path(out_dir, "products_repaired")),
        lambda: write_csv(order_repairs, csv_path(out_dir, "order_repairs")),
        lambda: write_csv(dropped_products, csv_path(out_dir, "product_repairs")),
    ]
    before, after, *_ = run_together(orders.sparkSession, steps)
    before = _report_rankings(before, "before")
    after = _report_rankings(after, "after")
    return before.join(after, ["report", "label"], "full").select(
        "report",
        "label",
        "total_before",
        "total_after",
        "position_before",
        "position_after",
    )


def _apply_suggestions(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply the suggested values, keeping the originals in `old_customer_id` and `old_product`.

    Only orders that a Bloom filter flags as candidates are joined and materialized again.
    """
    suggestions = (
        unmatched_customer_suggestions(orders, customers).select(
            "customer_id", "suggested_id"
        ),
        unmatched_product_suggestions(orders, products).select(
            "product", "suggested_name"
        ),
    )
    lookups = [measured(df.dropna()) for df in suggestions]
    flagged = orders.withColumns(
        {f"old_{name}": F.col(name) for name in _REPAIRED_COLUMNS}
    )
    flag_cols = [f"doubtful_{name}" for name in _REPAIRED_COLUMNS]
    for name, lookup, flag_col in zip(_REPAIRED_COLUMNS, lookups, flag_cols):
        flagged = flag_bloom_candidates(
            flagged, lookup.named(name, "suggestion").rows, [name], flag_col
        )
    candidates = flagged.filter(F.greatest(*flag_cols)).drop(*flag_cols)
    for name, lookup in zip(_REPAIRED_COLUMNS, lookups):
        candidates = lookup_join(candidates, lookup.named(name, "suggestion"), [name])
        candidates = candidates.withColumn(name, F.coalesce("suggestion", name)).drop(
            "suggestion"
        )
    return materialize(candidates).unionByName(
        flagged.filter(~F.greatest(*flag_cols)).drop(*flag_cols)
    )


def _deduplicate_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated orders, and `row_count` and `dropped_rows` per affected original row.

    For most orders only a hash is shuffled. Full rows are compared where that hash is duplicated.
    """
    old_value_cols = [f"old_{name}" for name in _REPAIRED_COLUMNS]
    has_id = F.isnotnull("order_id")
    row_count = F.col("row_count")
    hashed = orders.withColumn("digest", F.xxhash64(*CLEAN_ORDERS.names))
    # Nearly all hashes are unique, so partial aggregation before the shuffle would waste memory.
    num_partitions = orders.count() // TASK_ROWS.of(orders) + 1
    digests = (
        hashed.filter(has_id).select("digest").repartition(num_partitions, "digest")
    )
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    flagged = flag_bloom_candidates(hashed, duplicate_digests, ["digest"], "suspect")
    is_affected = F.col("suspect") | (
        F.array(*_REPAIRED_COLUMNS) != F.array(*old_value_cols)
    )
    # Identical rows are aggregated first, so the window only sees an order's distinct old values.
    order_window = Window.partitionBy(*CLEAN_ORDERS.names).orderBy(*old_value_cols)
    is_first = F.row_number().over(order_window) == 1
    counted = materialize(
        flagged.filter(is_affected)
        .groupBy(orders.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "dropped_rows",
            F.when(has_id, row_count - is_first.cast("int")).otherwise(0),
        )
    )
    deduplicated = counted.filter(has_id & (F.col("dropped_rows") < row_count)).select(
        orders.columns
    )
    reasons = [
        F.when(F.col(name) != F.col(f"old_{name}"), f"mistyped_{name}")
        for name in _REPAIRED_COLUMNS
    ]
    reason = F.concat_ws(
        ",", *reasons, F.when(F.col("dropped_rows") > 0, "repeated_order")
    )
    repairs = counted.withColumn("reason", reason).filter("reason <> ''")
    passthrough = flagged.filter(~has_id | ~is_affected).select(orders.columns)
    return deduplicated.union(passthrough).select(CLEAN_ORDERS.names), repairs


def _report_rankings(
    reports_by_name: Mapping[str, DataFrame], suffix: str
) -> DataFrame:
    rankings = reports.union_reports(reports_by_name).select(
        "report", "label", "total", "position"
    )
    return rankings.toDF("report", "label", f"total_{suffix}", f"position_{suffix}")
