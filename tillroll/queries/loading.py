"""Queries for CSV jobs, upload ingestion and incremental upserts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import refresh, repair
from tillroll.jobs.consolidation import consolidate
from tillroll.jobs.intake import load_uploads
from tillroll.jobs.month_store import MonthStore
from tillroll.jobs.restatement import IncrementalRevenue, restate_regions
from tillroll.jobs.together import run_together
from tillroll.jobs.upserts import CustomerStore, OrderStore, ProductStore
from tillroll.operators.sizing import measured
from tillroll.plans import cleaning, reports
from tillroll.queries.scoping import keeps_only_its_result, leaves_no_scratch
from tillroll.queries.shop import Shop
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.csv_files import csv_path, write_csv
from tillroll.sources.folders import join_path, resolve_output_dir
from tillroll.sources.tables import split_by_arrival_time
from tillroll.sources.uploads import validate_uploads


def run_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV, run the cleaning job on them and return its quality report."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    raw_dir = join_path(folder, "raw")
    _export_csv_tables(
        spark, {"customers": shop.raw_customers, "orders": shop.raw_orders}, raw_dir
    )
    return refresh.run_cleaning(spark, raw_dir, join_path(folder, "clean"))[
        "cleaning_report"
    ]


@keeps_only_its_result
def run_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned tables as CSV, run the analysis job on them and return all report rows."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    tables = {
        "customers_clean": shop.customers,
        "orders_clean": shop.orders,
        "products": shop.products,
    }
    clean_dir = join_path(folder, "clean")
    _export_csv_tables(spark, tables, clean_dir)
    reports_by_name = refresh.run_analysis(
        spark, clean_dir, clean_dir, join_path(folder, "reports")
    )
    return reports.union_reports(reports_by_name)


@keeps_only_its_result
def export_reports_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four reports as CSV, publish them as JSON and return the published records."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    report_dir = join_path(folder, "reports")
    refresh.write_reports(shop.all_reports, report_dir)
    return refresh.publish_reports(spark, report_dir, join_path(folder, "published"))


def validate_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's validation result, with record counts for usable files."""
    return validate_uploads(
        Shop(spark, data_dir).table("csv_uploads").drop("received_at")
    )


def read_order_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded order files into the raw order schema and quarantine rejected input."""
    uploads = Shop(spark, data_dir).table("csv_uploads")
    return load_uploads(uploads, "orders", resolve_output_dir(spark, out_dir))


def read_customer_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write uploaded customer records in a common CSV format and return them unchanged."""
    folder = resolve_output_dir(spark, out_dir)
    customers = load_uploads(
        Shop(spark, data_dir).table("csv_uploads"), "customers", folder
    )
    return write_csv(customers, csv_path(folder, "uploaded_customers"))


@leaves_no_scratch
def store_orders_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload_month: str = "2025-10",
) -> DataFrame:
    """Write cleaned orders partitioned by month, overwrite one partition and return a summary."""
    shop = Shop(spark, data_dir)
    orders = cleaning.clean_orders(shop.raw_orders, measured(shop.medians))
    store = MonthStore(spark, resolve_output_dir(spark, out_dir))
    store.write(orders)
    store.replace_month(orders, reload_month)
    return store.summary()


def upsert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the customers, upsert the customer feed and return the table with its changes."""
    shop = Shop(spark, data_dir)
    store = CustomerStore(spark, resolve_output_dir(spark, out_dir))
    store.load(shop.raw_customers)
    for batch_df in split_by_arrival_time(shop.table("customer_feed"), batches):
        store.merge(batch_df)
    return store.read_changes()


def upsert_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the raw orders, upsert the order feed and return the table."""
    shop = Shop(spark, data_dir)
    store = OrderStore(spark, resolve_output_dir(spark, out_dir))
    store.load(shop.raw_orders)
    for batch_df in split_by_arrival_time(shop.table("order_feed"), batches):
        store.merge(batch_df)
    return store.read()


def upsert_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product catalogue, upsert the uploaded price lists and return the table."""
    shop = Shop(spark, data_dir)
    store = ProductStore(spark, resolve_output_dir(spark, out_dir))
    store.load(shop.products)
    store.merge(shop.table("csv_uploads"))
    return store.read()


def incremental_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally update monthly revenue from the order feed and return the restatement."""
    shop = Shop(spark, data_dir)
    revenue = IncrementalRevenue(
        spark, resolve_output_dir(spark, out_dir), shop.products
    )
    revenue.load(shop.raw_orders)
    for batch_df in split_by_arrival_time(shop.table("order_feed"), batches):
        revenue.merge(batch_df)
    return revenue.restatement()


@keeps_only_its_result
def late_customer_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the regional report using the customer feed and show how revenue is reattributed."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    return restate_regions(
        shop.sales, shop.raw_customers, shop.table("customer_feed"), folder
    )


@keeps_only_its_result
def consolidate_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate the raw tables, feeds and uploads, and return all resulting report rows."""
    tables = {name: Shop(spark, data_dir).table(name) for name in TABLE_SCHEMAS}
    return reports.union_reports(
        consolidate(tables, resolve_output_dir(spark, out_dir))
    )


@keeps_only_its_result
def repair_and_restate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct mistyped join keys, deduplicate orders and products, and return the report changes."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    return repair.repair_and_restate(shop.orders, shop.customers, shop.products, folder)


def _export_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    run_together(
        spark,
        [partial(write_csv, df, csv_path(folder, name)) for name, df in tables.items()],
    )
