"""Dashboard transformations on the reports: KPIs, filtering, sorting and display formatting."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tillroll.functions import display
from tillroll.functions.money import money_sum
from tillroll.functions.text import alphabetical_sort_key
from tillroll.operators.columns import as_doubles, format_money
from tillroll.operators.ordering import with_row_number
from tillroll.plans.reports import get_report_key

# Source column of each display field, per report. Fields without a source column are null.
_DISPLAY_FIELDS = ("label", "region_label", "churn_label", "total_text", "average_text")
_DISPLAY_SOURCES = {
    "top_customers": ("name", "region", "churned", "total_spend", None),
    "category_performance": (
        "category",
        None,
        None,
        "total_revenue",
        "avg_order_value",
    ),
    "regional_analysis": (
        "region",
        None,
        None,
        "total_revenue",
        "avg_revenue_per_customer",
    ),
}


def build_kpi_summary(
    monthly_revenue: DataFrame, top_customers: DataFrame
) -> DataFrame:
    """Return one row: total revenue, months with revenue, top spender and top-customer churn."""
    is_customer = F.isnotnull("customer_id")
    top_spender = F.min(
        F.when(is_customer, F.struct(-F.col("total_spend"), "customer_id", "name"))
    )
    kpis = monthly_revenue.unionByName(top_customers, allowMissingColumns=True).agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.count("order_year_month").alias("revenue_months"),
        top_spender["name"].alias("top_name"),
        F.max("total_spend").alias("top_spend"),
        F.count_if("churned").alias("churned_count"),
    )
    return as_doubles(kpis)


def filter_month_range(
    df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Filter to months from `start` to `end`, inclusive. A None or empty bound is unbounded.

    Months are compared as strings, so the placeholder month for undated orders passes a lower
    bound and fails an upper bound.
    """
    return df.filter(_in_month_range(F.lit(start or ""), F.lit(end or "")))


def filter_month_ranges(
    monthly_revenue: DataFrame, ranges: Sequence[tuple[str, str]]
) -> DataFrame:
    """Apply several month ranges in one pass, tagging rows with `from_month` and `to_month`."""
    bounds = [
        F.struct(F.lit(start).alias("from_month"), F.lit(end).alias("to_month"))
        for start, end in ranges
    ]
    exploded = monthly_revenue.select(F.inline(F.array(*bounds)), "*")
    return exploded.filter(_in_month_range(F.col("from_month"), F.col("to_month")))


def search_rows(
    df: DataFrame, search_text: str, cols: Sequence[str] = ("name", "region")
) -> DataFrame:
    """Return rows where any of `cols` contains the literal `search_text`, ignoring case."""
    return df.filter(_contains_text(F.lit(search_text), cols))


def search_rows_multi(
    df: DataFrame, search_texts: Sequence[str], cols: Sequence[str] = ("name", "region")
) -> DataFrame:
    """Run several searches in one pass, tagging each match with its `search_text`."""
    exploded = df.select(F.explode(F.lit(list(search_texts))).alias("search_text"), "*")
    return exploded.filter(_contains_text(F.col("search_text"), cols))


def sort_rows(
    customers: DataFrame, col: str = "total_spend", ascending: bool = False
) -> DataFrame:
    """Add each customer's `position` when sorted by `col`.

    Strings sort alphabetically and nulls sort last in both directions. Ties are broken by spend
    descending, then by customer ID.
    """
    is_string = isinstance(customers.schema[col].dataType, StringType)
    sort_key = alphabetical_sort_key(F.col(col)) if is_string else F.col(col)
    primary_order = (
        sort_key.asc_nulls_last() if ascending else sort_key.desc_nulls_last()
    )
    return with_row_number(
        customers, [primary_order, F.desc("total_spend"), "customer_id"]
    )


def build_sort_variants(customers: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Union both sort directions for each of `cols`, tagged with `sort_column` and `ascending`."""
    variants = [
        sort_rows(customers, col, ascending).select(
            F.lit(col).alias("sort_column"),
            F.lit(ascending).alias("ascending"),
            "position",
            *customers.columns,
        )
        for col in cols
        for ascending in (True, False)
    ]
    return reduce(DataFrame.union, variants)


def label_report(report: DataFrame, name: str) -> DataFrame:
    """Replace the named report's blank strings with fallback labels and its churn flag with text."""
    if name != "top_customers":
        key = get_report_key(name)
        return report.withColumn(key, display.label_or_default(F.col(key), "Unknown"))
    return report.withColumns(
        {
            "name": display.label_or_default(F.col("name")),
            "region": display.label_or_default(F.col("region")),
            "churned": display.churn_label(F.col("churned")),
        }
    )


def build_display_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the customer, category and region reports, keyed by name, into one display schema."""
    return reduce(
        DataFrame.union,
        [_format_for_display(reports[name], name) for name in _DISPLAY_SOURCES],
    )


def customer_directory(customer_spend: DataFrame, search_text: str) -> DataFrame:
    """Return display rows for buyers whose name or region contains the text, numbered by name."""
    return (
        search_rows(customer_spend, search_text)
        .transform(sort_rows, "name", ascending=True)
        .transform(label_report, "top_customers")
        .transform(format_money, ["total_spend"])
        .select("customer_id", "position", "name", "region", "total_spend", "churned")
        .toDF(
            "customer_id",
            "position",
            "name_label",
            "region_label",
            "spend_text",
            "churn_label",
        )
    )


def _format_for_display(report: DataFrame, name: str) -> DataFrame:
    money_cols = [
        field.name for field in report.schema if isinstance(field.dataType, DoubleType)
    ]
    display_cols = [
        (F.col(source) if source else F.lit(None).cast("string")).alias(field)
        for field, source in zip(_DISPLAY_FIELDS, _DISPLAY_SOURCES[name])
    ]
    return (
        report.withColumn("row_key", F.col(get_report_key(name)))
        .transform(label_report, name)
        .transform(format_money, money_cols)
        .select(F.lit(name).alias("report"), "row_key", *display_cols)
    )


def _in_month_range(start: Column, end: Column) -> Column:
    month = F.col("order_year_month")
    return (month >= start) & ((end == "") | (month <= end))


def _contains_text(search_text: Column, cols: Sequence[str]) -> Column:
    return reduce(
        or_,
        [
            F.lower(F.coalesce(c, F.lit(""))).contains(F.lower(search_text))
            for c in cols
        ],
    )
