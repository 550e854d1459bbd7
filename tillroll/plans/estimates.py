"""Approximate aggregates with known error, using bounded-size sketches, and audit sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import explode_days
from tillroll.functions.status import STATUSES
from tillroll.operators.joins import lookup_join
from tillroll.operators.sampling import sample_per_group
from tillroll.plans.cleaning import filter_known_amounts
from tillroll.plans.reports import CHURN_DAYS, filter_dated_purchases
from tillroll.sources.folders import materialize

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_product_medians(
    raw_orders: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each product's 5th, 50th and 95th percentile amount, within `rank_error` in rank."""
    quantiles = F.percentile_approx("amount", [0.05, 0.5, 0.95], round(1 / rank_error))
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(("p05", "p50", "p95"))
    ]
    by_product = filter_known_amounts(raw_orders).groupBy("product")
    return by_product.agg(F.count("*").alias("known_rows"), *quantile_cols)


def build_monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact `order_rows` and a mergeable HLL sketch of `buyers` per region and month."""
    customer_regions = customers.select("customer_id", "region")
    return (
        lookup_join(
            filter_dated_purchases(orders), customer_regions, ["customer_id"], "inner"
        )
        .groupBy("region", "order_year_month")
        .agg(F.count("*").alias("order_rows"), _buyer_sketch())
    )


def estimate_regional_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, year and all time, both by region and overall."""
    month = F.col("order_year_month")
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month, month.substr(1, 4), F.lit("all")))
        )
        .groupingSets([["region", "period"], ["period"]], "region", "period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_active_customers(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Estimate, for each date, the distinct buyers on that date or in the preceding `days` days.

    The calendar is split into blocks as long as the rolling window. Each window is then a suffix
    of one block plus a prefix of the next, so each date needs three sketch merges instead of one
    per day in the window.
    """
    daily_sketches = (
        filter_dated_purchases(orders)
        .groupBy(F.col("order_date").alias("as_of"))
        .agg(_buyer_sketch())
    )
    daily_sketches = materialize(daily_sketches)
    first_date = F.min("as_of")
    last_date = F.max("as_of")
    date_spine = daily_sketches.select(
        first_date.alias("first"),
        explode_days(F.date_sub(first_date, days), last_date).alias("as_of"),
    )
    block_window = Window.partitionBy(F.floor(F.unix_date("as_of") / (days + 1)))
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def cumulative_union(order: Column) -> Column:
        window = cumulative_window.orderBy(order)
        return F.when(
            F.count("buyers").over(window) > 0, F.hll_union_agg("buyers").over(window)
        )

    dense_daily = date_spine.join(daily_sketches, "as_of", "left")
    prefixes = dense_daily.filter("as_of >= first").select(
        "as_of", cumulative_union(F.asc("as_of")).alias("head")
    )
    suffixes = dense_daily.select(
        cumulative_union(F.desc("as_of")), F.date_add("as_of", days)
    ).toDF("tail", "as_of")
    active_count = F.hll_sketch_estimate(
        F.coalesce(F.hll_union("head", "tail"), "head", "tail")
    )
    return prefixes.join(suffixes, "as_of", "left").select(
        "as_of", F.coalesce(active_count, F.lit(0)).alias("approx_active")
    )


def approx_heavy_keys(
    df: DataFrame, cols: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in one scan: string column values in at least `min_share` of the rows.

    Each column's frequent-items sketch has an error far below a quarter of `min_share`, so a
    threshold of three quarters of `min_share` has no false negatives and returns no value below
    half of `min_share`.
    """
    k = round(2 / min_share)
    max_items_tracked = round(50 / min_share)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"approx_top_k(`{name}`, {k}, {max_items_tracked})").alias("top"),
        )
        for name in cols
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"), F.count("*").alias("total_rows"))
        .select(F.inline("sketches"), "total_rows")
        .select(
            "column_name", F.inline("top").alias("value", "approx_rows"), "total_rows"
        )
        .filter(
            F.isnotnull("value")
            & (F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
        )
    )


def audit_order_sample(orders: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Draw a deterministic stratified sample of `size` orders per month and status, with weights."""
    status = F.col("status")
    strata = ["order_year_month", "status_group"]
    status_group = F.when(status.isin(*STATUSES), status).otherwise("other")
    stratified = orders.withColumn("status_group", status_group)
    stratum_sizes = stratified.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    sampled = sample_per_group(stratified, strata, size, seed).join(
        stratum_sizes, strata
    )
    return sampled.select(*stratified.columns, "stratum_rows", weight.alias("weight"))


def _buyer_sketch() -> Column:
    # Hash the IDs first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_PRECISION).alias("buyers")
