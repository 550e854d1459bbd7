"""Recurring batch jobs: raw CSV files to clean tables, clean tables to reports, reports to JSON.

Every job validates all its inputs before writing and fully overwrites each output, so it is safe
to rerun after an interruption.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.jobs.together import run_together
from tillroll.operators.ordering import with_row_number
from tillroll.plans import cleaning, quality, reports
from tillroll.schemas import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    DATASET_SCHEMAS,
    REPORT_SCHEMAS,
    STRING,
)
from tillroll.sources.csv_files import (
    csv_path,
    read_csv,
    read_records,
    read_report,
    write_csv,
)
from tillroll.sources.folders import (
    join_path,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from tillroll.sources.json_files import export_json, to_json_record

log = logging.getLogger(__name__)

_MONEY_COLUMNS = ("amount", "total_revenue", "total_spend")


def run_cleaning(
    spark: SparkSession, raw_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Clean `customers.csv` and `orders.csv`, and return scans of the stored outputs by name.

    These are `customers_clean`, `orders_clean`, the `cleaning_report` with rows and nulls before
    and after, and the dates and statuses that could not be read, as `rejected_values`.
    """
    with scratch_scope(spark):
        return _clean_tables(
            *_read_raw_tables(spark, raw_dir, "customers", "orders"), out_dir
        )


def run_analysis(
    spark: SparkSession, clean_dir: str, raw_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Compute the four reports from the clean tables and `products.csv`; return scans by name.

    A fifth output, `analysis_notes`, gives the counts of unmatched orders and the churn anchor.
    """
    with scratch_scope(spark):
        return _build_reports(clean_dir, read_raw(spark, raw_dir, "products"), out_dir)


def full_refresh(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run cleaning, then analysis; return row count, column count and money total of six outputs."""
    with scratch_scope(spark):
        customers, orders, products = _read_raw_tables(spark, raw_dir, *DATASET_SCHEMAS)
        outputs = _clean_tables(customers, orders, out_dir) | _build_reports(
            out_dir, products, out_dir
        )
    output_names = ["customers_clean", "orders_clean", *REPORT_SCHEMAS]
    return reduce(
        DataFrame.union,
        [_summarize_output(outputs[name], name) for name in output_names],
    )


def publish_reports(spark: SparkSession, report_dir: str, out_dir: str) -> DataFrame:
    """Export each stored report as sorted JSON Lines, and return the records with row numbers."""

    def publish(name: str, report: DataFrame) -> DataFrame:
        published = export_json(
            reports.order_report(report, name), join_path(out_dir, f"{name}.json")
        )
        return with_row_number(published, reports.get_report_sort_keys(name)).select(
            F.lit(name).alias("report"),
            "position",
            F.col(reports.get_report_key(name)).alias("label"),
            to_json_record(report.columns).alias("record"),
        )

    def publish_all() -> DataFrame:
        reads = [
            partial(read_report, spark, csv_path(report_dir, name), name)
            for name in REPORT_SCHEMAS
        ]
        steps = [
            partial(publish, *args)
            for args in zip(REPORT_SCHEMAS, run_together(spark, reads))
        ]
        return reduce(DataFrame.union, run_together(spark, steps))

    return materialize_with_cleanup(spark, publish_all)


def validate_raw_files(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Check the three raw files for records with too many fields, which would fail the jobs.

    These records are written to `refused_records` with their file and field counts, for the sender
    to fix. Returns one row per table and `field_count` with `record_count`, the `refused` flag and,
    for accepted records, `null_cells`: the number of string cells that are empty or marked missing.
    """

    def profile_records(dataset: str) -> DataFrame:
        schema = DATASET_SCHEMAS[dataset]
        records = read_records(
            spark, csv_path(raw_dir, dataset), schema, require_rows=False
        )
        null_count = sum(
            F.isnull(field.name).cast("int")
            for field in schema
            if field.dataType == STRING
        )
        labeled = records.select(F.lit(dataset).alias("table_name"), "*")
        return labeled.withColumn("nulls", F.when(~F.col("refused"), null_count)).drop(
            *schema.names
        )

    def validate_all() -> DataFrame:
        profiles = run_together(
            spark, [partial(profile_records, dataset) for dataset in DATASET_SCHEMAS]
        )
        records = reduce(DataFrame.union, profiles)
        rejected = records.filter("refused").drop("refused", "nulls")
        write_csv(rejected, csv_path(out_dir, "refused_records"))
        return records.groupBy("table_name", "field_count").agg(
            F.count("*").alias("record_count"),
            F.bool_or("refused").alias("refused"),
            F.sum("nulls").alias("null_cells"),
        )

    return materialize_with_cleanup(spark, validate_all)


def read_raw(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    """Validate and load the raw customers, orders or products CSV."""
    return read_csv(spark, csv_path(raw_dir, dataset), DATASET_SCHEMAS[dataset])


def write_clean_customers(customers: DataFrame, out_dir: str) -> DataFrame:
    """Write `customers_clean`, latest signup first, and return a scan of it."""
    sorted_customers = customers.orderBy(
        F.desc_nulls_last("signup_date"), "customer_id"
    )
    return write_csv(sorted_customers, csv_path(out_dir, "customers_clean"))


def write_clean_orders(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write `orders_clean` and return a scan of it."""
    return write_csv(orders, csv_path(out_dir, "orders_clean"))


def store_report(report: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Write the named report in its sort order and return a scan of it."""
    return write_csv(reports.order_report(report, name), csv_path(out_dir, name))


def write_reports(
    reports_by_name: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Write several reports concurrently and return scans of them by name."""
    spark = next(iter(reports_by_name.values())).sparkSession
    steps = [
        partial(store_report, report, name, out_dir)
        for name, report in reports_by_name.items()
    ]
    return dict(zip(reports_by_name, run_together(spark, steps)))


def write_analysis_notes(
    orders: DataFrame, customers: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Write and log `analysis_notes` (unmatched order counts, churn reference date); return a scan."""
    metadata = quality.analysis_notes(orders, customers, products)
    metadata = write_csv(metadata, csv_path(out_dir, "analysis_notes"))
    row = metadata.first()
    log.info(
        "%d orders match no customer and %d no product", row.no_customer, row.no_product
    )
    log.info("Churn is measured from %s", row.churn_anchor)
    return metadata


def _read_raw_tables(
    spark: SparkSession, raw_dir: str, *datasets: str
) -> list[DataFrame]:
    return run_together(
        spark, [partial(read_raw, spark, raw_dir, name) for name in datasets]
    )


def _clean_tables(
    customers: DataFrame, orders: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    steps = [
        partial(_clean_customers, customers, out_dir),
        partial(_clean_orders, orders, out_dir),
        partial(_write_rejected_values, orders, out_dir),
    ]
    customer_outputs, order_outputs, rejected = run_together(orders.sparkSession, steps)
    report = customer_outputs.pop("report").union(order_outputs.pop("report"))
    report = report.orderBy("table_name", "column_name")
    report = write_csv(report, csv_path(out_dir, "cleaning_report"))
    return (
        customer_outputs
        | order_outputs
        | {"rejected_values": rejected, "cleaning_report": report}
    )


def _clean_customers(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean and write the customers; return a scan and their rows of the cleaning `report`."""
    cleaned = materialize(cleaning.clean_customers(raw))
    report = quality.cleaning_report(raw, cleaned, "customers")
    return {
        "customers_clean": write_clean_customers(cleaned, out_dir),
        "report": report,
    }


def _clean_orders(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean and write the orders; return a scan and cleaning `report` metrics observed on write."""
    cleaned = cleaning.clean_orders(raw)
    observation = Observation()
    observed = cleaned.observe(
        observation, quality.null_profile_agg(cleaned, cleaned.columns)
    )
    stored = write_clean_orders(observed, out_dir)
    metrics = pa.Table.from_pylist([row.asDict() for row in observation.get["figures"]])
    clean_profile = raw.sparkSession.createDataFrame(metrics)
    report = quality.compare_null_profiles(
        quality.null_profile(raw, cleaned.columns), clean_profile, "orders"
    )
    return {"orders_clean": stored, "report": report}


def _build_reports(
    clean_dir: str, products: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    spark = products.sparkSession
    schemas = {"customers_clean": CLEAN_CUSTOMERS, "orders_clean": CLEAN_ORDERS}
    reads = [
        partial(read_csv, spark, csv_path(clean_dir, name), schemas[name])
        for name in schemas
    ]
    customers, orders = run_together(spark, reads)
    steps = [
        lambda: write_reports(
            reports.all_reports(orders, customers, products), out_dir
        ),
        lambda: write_analysis_notes(orders, customers, products, out_dir),
    ]
    stored_reports, metadata = run_together(spark, steps)
    return stored_reports | {"analysis_notes": metadata}


def _write_rejected_values(raw_orders: DataFrame, out_dir: str) -> DataFrame:
    path = csv_path(out_dir, "rejected_values")
    rejected = write_csv(quality.rejected_values(raw_orders), path)
    if count := rejected.agg(F.sum("row_count")).first()[0]:
        log.warning(
            "%d order dates and statuses could not be interpreted; see %s", count, path
        )
    return rejected


def _summarize_output(output: DataFrame, name: str) -> DataFrame:
    money_totals = [
        money_sum(col) for col in _MONEY_COLUMNS if col in output.columns
    ] or [F.lit(None)]
    return output.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        F.lit(len(output.columns)).alias("column_count"),
        money_totals[0].cast("double").alias("money_total"),
    )
