"""Exact medians per group, for groups of any size.

Spark's built-in median holds every distinct value of a group in a single task. However, clamping
values to a range that contains the median does not change the median. Large inputs are therefore
reduced first: a histogram locates the bucket containing the middle ranks, the values are clamped
to that bucket, and this repeats until each group fits in one task. The input itself is scanned
twice, and only counts are shuffled.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import finite_or_null, is_finite
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import TASK_ROWS, Sized, is_small, measured
from tillroll.sources.folders import materialize

# The value range is unknown for the first histogram, so it uses log-scale buckets about 3% wide.
_BUCKETS_PER_LOG_UNIT = 32
# Later histograms split the remaining range into equal-width buckets.
_BUCKETS_PER_RANGE = 4096


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str = "median",
    weight: str | None = None,
) -> DataFrame:
    """Return the keys and exact median (`output_col`) of each group that has a finite value.

    For an even count, the median is the mean of the two middle values. Null keys form their own
    group. `weight` optionally names a column holding each row's frequency.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values = df.filter(is_finite(F.col(value_col))).select(
        *keys, F.col(value_col).alias("_value"), frequency.cast("long").alias("_weight")
    )
    if not is_small(values):
        values = _reduce_median_candidates(values, keys).repartition(*keys)
    return values.groupBy(*keys).agg(
        F.percentile("_value", 0.5, F.col("_weight")).alias(output_col)
    )


def log_bucket(value: Column) -> Column:
    """Return the log-scale histogram bucket of a finite value, for when the range is unknown."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def compute_histogram_medians(
    counts: DataFrame, histogram: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Compute the exact `median` per non-null `key` from signed counts (`rows`) of finite values.

    `histogram` holds the same counts by `key` and `slice`, the `log_bucket` of the value. It
    locates the median bucket, so `counts` is scanned once and only that bucket is shuffled.
    """

    def sum_net_counts(deltas: DataFrame, group_col: str) -> DataFrame:
        return (
            deltas.groupBy(key, group_col)
            .agg(F.sum("rows").alias("rows"))
            .filter("rows > 0")
        )

    row_count = F.col("rows")
    key_window = Window.partitionBy(key)
    cumulative_count = F.sum(row_count).over(key_window.orderBy("slice"))
    side_counts = {
        "below": cumulative_count - row_count,
        "above": F.sum(row_count).over(key_window) - cumulative_count,
    }
    ranked = sum_net_counts(histogram, "slice").withColumns(side_counts)
    median_buckets = measured(ranked.filter("abs(below - above) <= rows"))
    bucketed = counts.withColumn("slice", log_bucket(F.col(value_col)))
    candidates = sum_net_counts(
        lookup_join(bucketed, median_buckets, [key, "slice"], "left_semi"), value_col
    )
    # Values outside the median buckets only matter as above or below, and equal counts cancel out.
    imbalance = F.min("above") - F.min("below")
    sentinels = median_buckets.rows.groupBy(key).agg(
        F.signum(imbalance) * sys.float_info.max, F.abs(imbalance)
    )
    values = materialize(candidates.union(sentinels).filter("rows > 0"))
    return compute_group_medians(values, [key], value_col, weight="rows")


def fill_from_medians(
    df: DataFrame, col: str, medians: DataFrame | Sized, key: str
) -> DataFrame:
    """Replace null and non-finite values of `col` with the `median` looked up by `key`."""
    imputed = F.coalesce(finite_or_null(F.col(col)), F.col("median"))
    return lookup_join(df, medians, [key]).withColumn(col, imputed).drop("median")


def impute_group_median(df: DataFrame, col: str, key: str) -> DataFrame:
    """Impute missing values of `col` with the median per `key`, or null if no key or median."""
    return fill_from_medians(
        df, col, compute_group_medians(df.dropna(subset=[key]), [key], col), key
    )


def _reduce_median_candidates(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce weighted values until each group fits in one task, preserving the medians."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bucket = log_bucket(value)
    while True:
        median_ranges = measured(_find_median_ranges(values, keys, bucket))
        values = (
            lookup_join(
                values.select(*keys, value, "_weight"),
                median_ranges,
                keys,
                "inner",
                null_safe=True,
            )
            .groupBy(
                *keys, low, high, F.greatest(low, F.least(high, value)).alias("_value")
            )
            .agg(F.sum("_weight").alias("_weight"))
        )
        if median_ranges.rows.filter(
            F.col("_inside") > max(TASK_ROWS.of(values), 2)
        ).isEmpty():
            return values
        values = materialize(values)
        bucket = F.floor(F.try_divide(value - low, high - low) * _BUCKETS_PER_RANGE)


def _find_median_ranges(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each group's range containing both middle values, and a bound on its row count."""
    histogram = values.groupBy(*keys, bucket.alias("_slice")).agg(
        F.sum("_weight").alias("_weight"),
        F.count("*").alias("_rows"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
    )
    group_window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_through": F.sum("_weight").over(group_window.orderBy("_slice")),
            "_total": F.sum("_weight").over(group_window),
        }
    )
    median_buckets = ranked.filter(
        "2 * _through >= _total AND 2 * (_through - _weight) <= _total"
    )
    # If the median falls between two buckets, the middle values are the lower bucket's maximum
    # and the upper bucket's minimum.
    is_single_bucket = F.count("*") == 1
    has_multiple_values = is_single_bucket & (F.min("_min") < F.max("_max"))
    return median_buckets.groupBy(*keys).agg(
        F.when(is_single_bucket, F.min("_min")).otherwise(F.min("_max")).alias("_low"),
        F.when(is_single_bucket, F.max("_max")).otherwise(F.max("_min")).alias("_high"),
        F.when(has_multiple_values, F.sum("_rows")).otherwise(0).alias("_inside"),
    )
