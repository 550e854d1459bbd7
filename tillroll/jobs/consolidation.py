"""Consolidate the raw tables, both feeds and uploaded files into clean tables and reports."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.jobs import refresh
from tillroll.jobs.together import run_together
from tillroll.jobs.upserts import best_offer_first, newest_first
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import first_per_key
from tillroll.operators.screening import filter_by_keys
from tillroll.operators.sizing import measured
from tillroll.plans import cleaning, reports
from tillroll.plans.audits import resent_upload_audit
from tillroll.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tillroll.sources.csv_files import csv_path, write_csv
from tillroll.sources.folders import join_path, materialize, scratch_scope
from tillroll.sources.uploads import (
    get_valid_records,
    get_rejected_records,
    parse_upload_records,
)


def consolidate(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Merge the six input tables, keyed by name, and return scans of the four written reports.

    The latest delivery of each order and the latest price of each product are upserted into the raw
    tables by id. Uploaded orders are appended, and customers are deduplicated with no preference
    for any source. Duplicate uploads are skipped. Also writes the clean tables, `products`,
    `analysis_notes` and `set_aside`, which lists each excluded file, record and delivery with the
    reason.
    """
    uploads = tables["csv_uploads"]
    order_feed = tables["order_feed"]
    spark = uploads.sparkSession
    with scratch_scope(spark):
        duplicate_uploads = measured(
            resent_upload_audit(uploads).select("upload_id", "dataset")
        )
        records = materialize(
            parse_upload_records(
                lookup_join(uploads, duplicate_uploads, ["upload_id"], "left_anti")
            )
        )
        product_updates = get_valid_records(records, "products")
        orders = _upsert(tables["raw_orders"], order_feed, "order_id", newest_first())
        orders = orders.union(get_valid_records(records, "orders")[RAW_ORDERS.names])
        orders = materialize(orders, compression="zstd")
        orders = materialize(cleaning.clean_orders(orders), compression="zstd")
        uploaded_customers = get_valid_records(records, "customers")
        customer_sources = (
            tables["raw_customers"],
            tables["customer_feed"],
            uploaded_customers,
        )
        customers = reduce(
            DataFrame.union, [df[RAW_CUSTOMERS.names] for df in customer_sources]
        )
        customers = materialize(cleaning.clean_customers(customers))
        products = _upsert(
            tables["raw_products"], product_updates, "product_id", best_offer_first()
        )
        products = materialize(products)
        excluded = _collect_excluded_records(
            records, duplicate_uploads.rows, product_updates, order_feed
        )
        reports_by_name = reports.all_reports(orders, customers, products)
        steps = [
            lambda: refresh.write_reports(reports_by_name, out_dir),
            lambda: refresh.write_analysis_notes(orders, customers, products, out_dir),
            lambda: refresh.write_clean_orders(orders, out_dir),
            lambda: refresh.write_clean_customers(customers, out_dir),
            lambda: write_csv(products, csv_path(out_dir, "products")),
            lambda: excluded.write.parquet(
                join_path(out_dir, "set_aside"), mode="overwrite"
            ),
        ]
        return run_together(spark, steps)[0]


def _upsert(
    target: DataFrame, updates: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Upsert the first update per key by `order_by`, replacing all `target` rows with that key."""
    latest_updates = first_per_key(
        updates.filter(F.isnotnull(key)), [key], order_by
    ).select(target.columns)
    return filter_by_keys(
        target, updates.select(key).distinct(), [key], "left_anti"
    ).union(latest_updates)


def _collect_excluded_records(
    records: DataFrame,
    duplicate_uploads: DataFrame,
    product_updates: DataFrame,
    order_feed: DataFrame,
) -> DataFrame:
    record_json = F.to_json(F.struct(*RAW_ORDERS.names)).alias("record")
    null_id_deliveries = order_feed.filter(F.isnull("order_id")).select(
        "delivery_id", "received_at", record_json
    )
    excluded_dfs = [
        get_rejected_records(records),
        duplicate_uploads.withColumn("reason", F.lit("resent")),
        get_rejected_records(
            product_updates.filter(F.isnull("product_id")).withColumn(
                "reason", F.lit("no_product_id")
            )
        ),
        null_id_deliveries.withColumns(
            {"dataset": F.lit("orders"), "reason": F.lit("no_order_id")}
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), excluded_dfs
    )
