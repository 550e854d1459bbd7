"""Order lines: orders joined to the product catalog, with additive measures for reporting.

An order counts once per catalog row matching its product name. To avoid join fan-out, each line
carries weighted measures instead: `rows`, the number of those rows with an order ID and with an
amount, and exact `revenue`. A name listed a thousand times therefore yields one line per order and
category, and aggregated lines can be aggregated again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_decimal_amount, checked_order_amount, money_sum
from tillroll.functions.status import COMPLETED
from tillroll.plans.enrichment import join_products
from tillroll.sources.folders import materialize

_COUNT_COLUMNS = ("rows", "order_count", "priced_rows")


def build_order_lines(
    orders: DataFrame, products: DataFrame, detail_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Build order lines from cleaned orders, including the catalog's `detail_cols`."""
    return _with_weighted_measures(
        with_product_details(orders, products, detail_cols), F.col("listings")
    ).drop("listings")


def with_product_details(
    df: DataFrame, products: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the catalog's `detail_cols` and their catalog row count, `listings` (1 if unmatched)."""
    listing_counts = products.groupBy("product_name", *detail_cols).agg(
        F.count("*").alias("listings")
    )
    return (
        join_products(df, listing_counts).drop("product_name").fillna({"listings": 1})
    )


def to_order_lines(df: DataFrame) -> DataFrame:
    """Convert denormalized orders to lines of weight 1. Existing lines are returned unchanged."""
    return df if "revenue" in df.columns else _with_weighted_measures(df, F.lit(1))


def filter_completed_lines(df: DataFrame) -> DataFrame:
    """Return the completed order lines, which are the ones that count toward revenue."""
    return to_order_lines(df).filter(F.col("status") == COMPLETED)


def preaggregate_lines(lines: DataFrame, *groupings: Sequence[str]) -> list[DataFrame]:
    """Aggregate lines by each grouping set in a single pass that several reports can share.

    Each aggregate keeps its latest `order_date`. Any `status` other than completed becomes null.
    """
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    aggregated = materialize(
        lines.withColumn("status", F.when(F.col("status") == COMPLETED, COMPLETED))
        .groupingSets(
            [["status", *grouping] for grouping in groupings], "status", *keys
        )
        .agg(
            F.array(*[F.grouping(key) == 0 for key in keys]).alias("grouped_by"),
            line_revenue().alias("revenue"),
            F.max("order_date").alias("order_date"),
            *[F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS],
        )
    )
    grouping_masks = [
        F.lit([key in grouping for key in keys]) for grouping in groupings
    ]
    return [aggregated.filter(F.col("grouped_by") == mask) for mask in grouping_masks]


def line_count(condition: Column | bool = True) -> Column:
    """Return an aggregate for the weighted row count of lines matching `condition`."""
    return F.sum(F.when(F.lit(condition), F.col("rows")).otherwise(0))


def order_count() -> Column:
    """Return the `order_count` aggregate: rows with an order ID, including duplicates."""
    return F.sum("order_count").alias("order_count")


def line_revenue(condition: Column | None = None) -> Column:
    """Return an aggregate for the exact revenue of lines matching `condition`, or 0 if none."""
    return money_sum("revenue", condition)


def _with_weighted_measures(orders: DataFrame, weight: Column) -> DataFrame:
    return orders.withColumns(
        {
            "rows": weight,
            "order_count": F.when(F.isnotnull("order_id"), weight).otherwise(0),
            "priced_rows": F.when(F.isnotnull("amount"), weight).otherwise(0),
            "revenue": to_decimal_amount(checked_order_amount() * weight),
        }
    )
