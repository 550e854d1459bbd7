"""The four standard reports and their building blocks.

Reports take order `lines` or the denormalised order table. The input needs no customer columns,
because orders are aggregated per customer before joining the customer table. This keeps the
largest shuffle small and avoids join skew by reducing each hot key to a single row.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.functions.status import COMPLETED
from tillroll.operators.columns import add_ratio, as_doubles, round_measures, zero_fill
from tillroll.operators.ordering import with_row_number
from tillroll.operators.ranking import top_k
from tillroll.plans.lines import (
    filter_completed_lines,
    preaggregate_lines,
    line_count,
    line_revenue,
    order_count,
    build_order_lines,
)
from tillroll.schemas import REPORT_SCHEMAS

CHURN_DAYS = 90
TOP_CUSTOMERS = 10

# The measure each report is sorted by, descending. Other reports are sorted by key only.
_RANKING_COLUMNS = {
    "top_customers": "total_spend",
    "category_performance": "total_revenue",
}


def filter_status(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Filter orders by exact cleaned status. Only completed orders count towards revenue."""
    return orders.filter(F.col("status") == status)


def filter_dated_purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null order date and customer id."""
    return filter_status(orders).filter(
        F.isnotnull("customer_id") & F.isnotnull("order_date")
    )


def get_anchor_date(orders: DataFrame) -> DataFrame:
    """Return one row with `anchor`, the latest order date across all statuses.

    Churn is measured from this date rather than the current date, so reruns are deterministic.
    """
    return orders.agg(F.max("order_date").alias("anchor"))


def flag_churn(
    customers: DataFrame, as_of: Column | date, days: int = CHURN_DAYS
) -> DataFrame:
    """Add `churned`: whether `last_order_date` is more than `days` before `as_of`. Never null."""
    is_churned = F.datediff(F.lit(as_of), "last_order_date") > days
    return customers.withColumn("churned", F.coalesce(is_churned, F.lit(False)))


def get_report_key(report_name: str) -> str:
    """Return the name of the report's key column."""
    return REPORT_SCHEMAS[report_name].names[0]


def get_report_sort_keys(report_name: str) -> list[Column]:
    """Return the report's sort keys."""
    ranking_keys = (
        [F.desc(_RANKING_COLUMNS[report_name])]
        if report_name in _RANKING_COLUMNS
        else []
    )
    return [*ranking_keys, F.asc(get_report_key(report_name))]


def order_report(report: DataFrame, report_name: str) -> DataFrame:
    """Sort the report for publishing."""
    return report.orderBy(*get_report_sort_keys(report_name))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum completed order revenue per month, including a group for undated orders."""
    by_month = filter_completed_lines(lines).groupBy("order_year_month")
    return as_doubles(by_month.agg(line_revenue().alias("total_revenue")))


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate completed lines per customer id.

    Returns the row count, the count of rows with an order id, exact spend and last order date.
    """
    return (
        filter_completed_lines(lines)
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            line_count().alias("order_rows"),
            order_count(),
            line_revenue().alias("total_spend"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def compute_buyer_activity(
    lines: DataFrame, as_of: Column | date, days: int = CHURN_DAYS
) -> DataFrame:
    """Compute each buyer's completed row count, spend, last order date, days inactive and churn flag."""
    return (
        compute_customer_totals(lines)
        .drop("order_count")
        .withColumn("days_inactive", F.datediff(F.lit(as_of), "last_order_date"))
        .transform(flag_churn, as_of, days)
        .transform(as_doubles)
    )


def customer_spend(
    lines: DataFrame, customers: DataFrame, as_of: Column | date, days: int = CHURN_DAYS
) -> DataFrame:
    """Enrich `compute_buyer_activity` with customer name and region, both null for unmatched ids."""
    customer_details = customers.select("customer_id", "name", "region")
    return customer_details.join(
        compute_buyer_activity(lines, as_of, days), "customer_id", "right"
    )


def top_customers(
    lines: DataFrame,
    customers: DataFrame,
    as_of: Column | date,
    k: int = TOP_CUSTOMERS,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Return the top `k` customers by spend, with their churn flag."""
    spend = customer_spend(lines, customers, as_of, days).select(
        REPORT_SCHEMAS["top_customers"].names
    )
    return top_k(spend, "total_spend", "customer_id", k)


def category_performance(lines: DataFrame) -> DataFrame:
    """Compute revenue, average order value and order count per category.

    The average covers rows with an amount and the count covers rows with an order id, so the
    average may differ from revenue divided by count.
    """
    return (
        filter_completed_lines(lines)
        .filter(F.isnotnull("category"))
        .groupBy("category")
        .agg(
            line_revenue().alias("total_revenue"),
            F.sum("priced_rows").alias("priced_rows"),
            order_count(),
        )
        .transform(add_ratio, "total_revenue", "priced_rows", "avg_order_value")
        .transform(round_measures, ["total_revenue"])
        .select(REPORT_SCHEMAS["category_performance"].names)
        .transform(as_doubles)
    )


def regional_analysis(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count, order count, revenue and revenue per customer for each region.

    Regions without sales are included.
    """
    return build_regional_report(region_order_stats(lines, customers), customers)


def build_regional_report(order_stats: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the regional report from the `order_count` and `total_revenue` of regions with sales."""
    return (
        join_region_stats(region_customer_counts(customers), order_stats)
        .transform(zero_fill, ["order_count", "total_revenue"])
        .transform(
            add_ratio, "total_revenue", "customer_count", "avg_revenue_per_customer"
        )
        .transform(as_doubles)
    )


def region_customer_counts(customers: DataFrame) -> DataFrame:
    """Count distinct customer ids per region, including customers without orders."""
    by_region = customers.filter(F.isnotnull("region")).groupBy("region")
    return by_region.agg(F.count_distinct("customer_id").alias("customer_count"))


def region_order_stats(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order count and exact revenue per region, excluding orders with no matching customer."""
    # The outer join leaves the customer side unfiltered, so the customer counts reuse its shuffle.
    return (
        customers.select("customer_id", "region")
        .join(compute_customer_totals(lines), "customer_id", "left")
        .groupBy("region")
        .agg(order_count(), money_sum("total_spend").alias("total_revenue"))
        .filter(F.isnotnull("order_count"))
    )


def join_region_stats(customer_counts: DataFrame, order_stats: DataFrame) -> DataFrame:
    """Left join order stats to customer counts. The stats are null for regions without sales."""
    return customer_counts.join(order_stats, "region", "left")


def all_reports(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build all four reports, keyed by name, in a single pass over the cleaned orders."""
    period_totals, customer_totals = preaggregate_lines(
        build_order_lines(orders, products),
        ["order_year_month", "category"],
        ["customer_id"],
    )
    return {
        "monthly_revenue": monthly_revenue(period_totals),
        "top_customers": top_customers(
            customer_totals, customers, get_anchor_date(period_totals).scalar()
        ),
        "category_performance": category_performance(period_totals),
        "regional_analysis": regional_analysis(customer_totals, customers),
    }


def union_reports(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union all four reports into a common schema, with each row's position within its report."""
    column_mapping = {
        "total_revenue": "total",
        "total_spend": "total",
        "avg_order_value": "average",
        "avg_revenue_per_customer": "average",
    }
    report_dfs = [
        with_row_number(reports_by_name[name], get_report_sort_keys(name))
        .withColumnsRenamed({get_report_key(name): "label", **column_mapping})
        .withColumn("report", F.lit(name))
        for name in REPORT_SCHEMAS
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
    measure_columns = ["total", "average", "order_count", "customer_count"]
    customer_columns = ["name", "region", "last_order_date", "churned"]
    return combined_df.select(
        "report", "position", "label", *measure_columns, *customer_columns
    )
