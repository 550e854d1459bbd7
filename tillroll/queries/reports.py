"""Queries for the cleaned tables, the four reports and their dashboard views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.refresh import (
    write_clean_customers,
    write_clean_orders,
    store_report,
)
from tillroll.plans import dashboard, enrichment, reports
from tillroll.queries.scoping import leaves_no_scratch
from tillroll.queries.shop import Shop
from tillroll.sources.csv_files import csv_path, write_csv
from tillroll.sources.folders import materialize, resolve_output_dir

MONTH_RANGES = (("2024-04", "2025-03"), ("2025-07", ""), ("", "2023-06"), ("", ""))
SEARCH_TEXTS = ("", "COAST", "ar", "É", "%")


def clean_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return deduplicated, typed customers with validated emails and a default region."""
    return write_clean_customers(
        Shop(spark, data_dir).customers, resolve_output_dir(spark, out_dir)
    )


@leaves_no_scratch
def clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return orders with parsed dates, imputed amounts and normalised statuses."""
    return write_clean_orders(
        Shop(spark, data_dir).orders, resolve_output_dir(spark, out_dir)
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every cleaned order with customer and product attributes."""
    shop = Shop(spark, data_dir)
    return enrichment.enrich_orders(shop.orders, shop.customers, shop.products)


@leaves_no_scratch
def monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return completed order revenue per month."""
    report = Shop(spark, data_dir).monthly_revenue
    return store_report(report, "monthly_revenue", resolve_output_dir(spark, out_dir))


@leaves_no_scratch
def top_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the top ten customers by spend, with their churn flag."""
    report = Shop(spark, data_dir).top_customers
    return store_report(report, "top_customers", resolve_output_dir(spark, out_dir))


@leaves_no_scratch
def category_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return revenue, average order value and order count per category."""
    report = reports.category_performance(Shop(spark, data_dir).sales)
    return store_report(
        report, "category_performance", resolve_output_dir(spark, out_dir)
    )


@leaves_no_scratch
def regional_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return customer count, order count, revenue and revenue per customer by region."""
    shop = Shop(spark, data_dir)
    report = reports.regional_analysis(shop.sales, shop.customers)
    return store_report(report, "regional_analysis", resolve_output_dir(spark, out_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend, last order date and churn flag."""
    return Shop(spark, data_dir).spend


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPI summary."""
    reports_by_name = Shop(spark, data_dir).all_reports
    return dashboard.build_kpi_summary(
        reports_by_name["monthly_revenue"], reports_by_name["top_customers"]
    )


def revenue_month_range(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[str, str]] = MONTH_RANGES
) -> DataFrame:
    """Filter the monthly report by each month range. An empty bound leaves that end unbounded."""
    return dashboard.filter_month_ranges(Shop(spark, data_dir).monthly_revenue, ranges)


def search_top_customers(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCH_TEXTS
) -> DataFrame:
    """For each search term, return the top customers whose name or region contains it."""
    return dashboard.search_rows_multi(
        Shop(spark, data_dir).top_customers.drop("last_order_date"), texts
    )


def sort_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers sorted by name, region and spend, each ascending and descending."""
    sort_columns = ["name", "region", "total_spend"]
    top_customers_df = materialize(
        Shop(spark, data_dir).top_customers.select("customer_id", *sort_columns)
    )
    return dashboard.build_sort_variants(top_customers_df, sort_columns)


def dashboard_display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the customer, category and region reports for display."""
    return dashboard.build_display_rows(Shop(spark, data_dir).all_reports)


@leaves_no_scratch
def customer_directory_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, text: str = "coast"
) -> DataFrame:
    """Write and return all buyers matching a search term, sorted by name and formatted for display."""
    customer_directory = dashboard.customer_directory(Shop(spark, data_dir).spend, text)
    path = csv_path(resolve_output_dir(spark, out_dir), "customer_directory")
    return write_csv(customer_directory.orderBy("position"), path)
