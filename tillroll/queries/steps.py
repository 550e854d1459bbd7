"""Queries that apply a single transformation to a whole table, to inspect its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import columns, medians, ranking
from tillroll.plans import cleaning, dashboard, enrichment, quality, reports
from tillroll.queries.shop import Shop
from tillroll.schemas import RAW_ORDERS
from tillroll.sources import csv_files, json_files
from tillroll.sources.folders import join_path, resolve_output_dir


def write_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw customers to CSV and read them back losslessly."""
    path = csv_files.csv_path(resolve_output_dir(spark, out_dir), "exported_customers")
    return csv_files.write_csv(Shop(spark, data_dir).raw_customers, path)


def read_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw orders to CSV and read them as a job would, with missing-value markers as null."""
    path = csv_files.csv_path(resolve_output_dir(spark, out_dir), "exported_orders")
    csv_files.write_csv(Shop(spark, data_dir).raw_orders, path)
    return csv_files.read_csv(spark, path, RAW_ORDERS)


def read_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top-customers report to CSV and reload it with its schema."""
    path = csv_files.csv_path(resolve_output_dir(spark, out_dir), "top_customers")
    csv_files.write_csv(Shop(spark, data_dir).top_customers, path)
    return csv_files.read_report(spark, path, "top_customers")


def export_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned customers as JSON Lines and read them back."""
    path = join_path(resolve_output_dir(spark, out_dir), "customers_clean.json")
    return json_files.export_json(Shop(spark, data_dir).customers, path)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the name and region of the raw customers."""
    return columns.strip_text(Shop(spark, data_dir).raw_customers, ["name", "region"])


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty and 'nan' emails and regions in the raw customers with null."""
    return columns.blank_to_null(
        Shop(spark, data_dir).raw_customers, ["email", "region"]
    )


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null regions in the raw customers with 'Unknown'."""
    return columns.fill_default(Shop(spark, data_dir).raw_customers, "region")


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the emails of the raw customers."""
    return columns.normalize_email(Shop(spark, data_dir).raw_customers)


def flag_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw customer has a well-formed email."""
    return columns.flag_valid_email(Shop(spark, data_dir).raw_customers)


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw customers' signup dates strictly as year-month-day."""
    return columns.parse_iso_date(Shop(spark, data_dir).raw_customers, "signup_date")


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw customers' signup dates like stored dates, allowing a time component."""
    return columns.coerce_date(Shop(spark, data_dir).raw_customers, "signup_date")


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer, before further cleaning."""
    versions_df = cleaning.prepare_customer_versions(
        Shop(spark, data_dir).raw_customers
    )
    return ranking.keep_latest(versions_df, ["customer_id"], "signup_date")


def drop_unrecoverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw orders that have neither an order ID nor a customer ID."""
    return cleaning.drop_unrecoverable(Shop(spark, data_dir).raw_orders)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order dates in any of the three supported formats."""
    return columns.parse_mixed_dates(Shop(spark, data_dir).raw_orders, "order_date")


def add_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order dates and add a year-month column."""
    return columns.add_year_month(parse_mixed_dates(spark, data_dir))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw order statuses to their canonical values."""
    return columns.normalize_status(Shop(spark, data_dir).raw_orders)


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts in the recoverable raw orders with the per-product median."""
    return medians.impute_group_median(
        drop_unrecoverable(spark, data_dir), "amount", "product"
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned orders to completed ones."""
    return reports.filter_status(Shop(spark, data_dir).orders)


def filter_month_range(
    spark: SparkSession, data_dir: str, start: str = "2024-04", end: str = "2025-03"
) -> DataFrame:
    """Filter the cleaned orders to a range of months."""
    return dashboard.filter_month_range(Shop(spark, data_dir).orders, start, end)


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned orders with their customers."""
    shop = Shop(spark, data_dir)
    return enrichment.join_customers(shop.orders, shop.customers)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned orders with the product catalogue."""
    shop = Shop(spark, data_dir)
    return enrichment.join_products(shop.orders, shop.products)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw orders."""
    return quality.null_profile(Shop(spark, data_dir).raw_orders)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the orders' row and null counts before and after cleaning, without writing output."""
    shop = Shop(spark, data_dir)
    return quality.cleaning_report(shop.raw_orders, shop.orders, "orders")


def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date, which is the reference date for churn."""
    return reports.get_anchor_date(Shop(spark, data_dir).typed_orders)


def flag_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's last completed order date and churn flag."""
    shop = Shop(spark, data_dir)
    buyers_df = reports.compute_customer_totals(shop.typed_orders).select(
        "customer_id", "last_order_date"
    )
    return reports.flag_churn(buyers_df, shop.anchor)


def region_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each region."""
    return reports.region_customer_counts(Shop(spark, data_dir).customers)


def region_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed order count and revenue for each region with sales."""
    shop = Shop(spark, data_dir)
    return columns.as_doubles(reports.region_order_stats(shop.sales, shop.customers))


def join_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join regional customer counts with order stats, which are null for regions without sales."""
    counts_df = region_customer_counts(spark, data_dir)
    return reports.join_region_stats(counts_df, region_order_stats(spark, data_dir))


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join regional customer counts with order stats, filling in 0 for regions without sales."""
    return columns.zero_fill(
        join_region_stats(spark, data_dir), ["order_count", "total_revenue"]
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each buyer's total spend to two decimal places (paise), using half-even rounding."""
    return columns.as_doubles(
        columns.round_measures(_load_buyer_totals(spark, data_dir), ["total_spend"])
    )


def add_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each buyer's average spend per order row, rounded from the exact quotient."""
    buyers_df = _load_buyer_totals(spark, data_dir)
    return columns.as_doubles(
        columns.add_ratio(buyers_df, "total_spend", "order_rows", "avg_spend")
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each buyer's total spend as a display string."""
    return columns.format_money(_load_buyer_totals(spark, data_dir), ["total_spend"])


def top_k(
    spark: SparkSession, data_dir: str, k: int = reports.TOP_CUSTOMERS
) -> DataFrame:
    """Return the IDs and totals of the top `k` buyers by spend."""
    top_buyers_df = ranking.top_k(
        _load_buyer_totals(spark, data_dir), "total_spend", "customer_id", k
    )
    return columns.as_doubles(top_buyers_df)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all buyers using the sort order of the top-customers report."""
    return reports.order_report(
        columns.as_doubles(_load_buyer_totals(spark, data_dir)), "top_customers"
    )


def search_rows(spark: SparkSession, data_dir: str, text: str = "coast") -> DataFrame:
    """Return the cleaned customers whose name or region contains `text`."""
    return dashboard.search_rows(Shop(spark, data_dir).customers, text)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers with their position when sorted by name."""
    buyers_df = Shop(spark, data_dir).spend.select("customer_id", "name", "total_spend")
    return dashboard.sort_rows(buyers_df, "name", ascending=True)


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers with fallback name and region labels, and the churn flag as a text label."""
    buyers_df = Shop(spark, data_dir).spend.select(
        "customer_id", "name", "region", "churned"
    )
    return dashboard.label_report(buyers_df, "top_customers")


def _load_buyer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals_df = reports.compute_customer_totals(Shop(spark, data_dir).sales)
    return totals_df.select("customer_id", "order_rows", "total_spend")
