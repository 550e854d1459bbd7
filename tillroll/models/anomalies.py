"""Daily order baselines per region and category, and anomaly detection against them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.functions.dates import explode_days, parse_date
from tillroll.functions.money import finite_or_null
from tillroll.functions.status import COMPLETED, standard_status
from tillroll.operators.joins import equi_join, lookup_join
from tillroll.operators.sizing import Sized
from tillroll.plans.quality import build_quality_checks
from tillroll.schemas import LONG, DATE, DOUBLE, STRING, build_schema
from tillroll.sources.folders import materialize

QUALITY_CHECKS = ("no_customer_id", "no_amount", "bad_date", "unknown_status")

# A segment is all orders, one region or one category; unmatched orders have a null segment.
_SEGMENT_SCHEMA = build_schema(dimension=STRING, segment=STRING)
# `sales` counts completed orders with a positive amount, the only ones whose log is defined.
_SUMS_SCHEMA = build_schema(
    **dict.fromkeys(["rows", "completed", "sales", *QUALITY_CHECKS], LONG),
    **dict.fromkeys(["revenue", "squares", "log_sum", "log_squares"], DOUBLE),
)
METRIC_KEYS = ["day", *_SEGMENT_SCHEMA.names]
METRICS_SCHEMA = build_schema(build_schema(day=DATE), _SEGMENT_SCHEMA, _SUMS_SCHEMA)
BASELINE_SCHEMA = build_schema(
    _SEGMENT_SCHEMA,
    weekday_rows=ArrayType(DOUBLE),
    revenue_unit=DOUBLE,
    log_mean=DOUBLE,
    log_variance=DOUBLE,
    past_sales=LONG,
    **{f"{check}_rate": DOUBLE for check in QUALITY_CHECKS},
)
ALERTS_SCHEMA = build_schema(
    build_schema(day=DATE),
    _SEGMENT_SCHEMA,
    metric=STRING,
    observed=DOUBLE,
    expected=DOUBLE,
    score=DOUBLE,
)


@dataclass(frozen=True)
class AnomalyConfig:
    """Baseline windows and alert thresholds for anomaly detection."""

    # Volume and prices drift, so they are fitted on recent weeks; failure rates use all history.
    recent_weeks: int = 13
    # Trailing window used to estimate the stream's record count and revenue per order.
    pace_days: int = 14
    # A new stream ramps up as status updates start arriving, so only drops alert during warm-up.
    warm_up_days: int = 7
    # Minimum sample size for the mean log amount to be approximately normal.
    min_sales: int = 20
    # In standard deviations. At high volume any deviation is significant, so a ratio is required too.
    min_score: float = 5.0
    min_factor: float = 1.5


def compute_daily_metrics(
    orders: DataFrame, day: Column, regions: Sized, categories: Sized
) -> DataFrame:
    """Aggregate raw orders into additive metrics (`METRICS_SCHEMA`) per day and segment."""
    is_completed = standard_status(F.col("status")) == COMPLETED
    quality_flags = {
        "no_customer_id": F.isnull("customer_id"),
        **build_quality_checks(),
    }
    facts = orders.select(
        "customer_id",
        "product",
        day.alias("day"),
        is_completed.alias("completed"),
        F.when(is_completed, finite_or_null(F.col("amount"))).alias("earned"),
        *[quality_flags[check].alias(check) for check in QUALITY_CHECKS],
    )
    revenue = F.col("earned")
    log_revenue = F.log("earned")
    partial_metrics = (
        lookup_join(
            lookup_join(facts, categories, ["product"]), regions, ["customer_id"]
        )
        .groupBy("day", "region", "category")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("completed").alias("completed"),
            F.count(log_revenue).alias("sales"),
            F.sum(revenue).alias("revenue"),
            F.sum(revenue * revenue).alias("squares"),
            F.sum(log_revenue).alias("log_sum"),
            F.sum(log_revenue * log_revenue).alias("log_squares"),
            *[F.count_if(check).alias(check) for check in QUALITY_CHECKS],
        )
        .withColumn("all", F.lit("all"))
        .unpivot(
            ["day", *_SUMS_SCHEMA.names],
            ["all", "region", "category"],
            *_SEGMENT_SCHEMA.names,
        )
    )
    return _sum_metrics(partial_metrics)


def fit_baseline(
    history: DataFrame,
    regions: Sized,
    categories: Sized,
    config: AnomalyConfig = AnomalyConfig(),
) -> DataFrame:
    """Fit each segment's weekday volume, amount distribution and check failure rates from raw orders."""
    day = parse_date(F.col("order_date"))
    metrics = materialize(compute_daily_metrics(history, day, regions, categories))
    latest_day = metrics.agg(F.max("day")).scalar()
    weeks = config.recent_weeks

    def sum_recent(col: str, condition: Column | bool = True) -> Column:
        return F.sum(F.when(F.col("is_recent") & condition, F.col(col)).otherwise(0))

    weekday_counts = [
        sum_recent("rows", F.weekday("day") == weekday) + 0.5 for weekday in range(7)
    ]
    log_mean = F.try_divide(sum_recent("log_sum"), sum_recent("sales"))
    log_variance = (
        F.try_divide(sum_recent("log_squares"), sum_recent("sales"))
        - log_mean * log_mean
    )
    return (
        metrics.withColumn("is_recent", F.datediff(latest_day, "day") < 7 * weeks)
        .groupBy(*_SEGMENT_SCHEMA.names)
        .agg(
            F.array(*[count / weeks for count in weekday_counts]).alias("weekday_rows"),
            # Scaled by this unit, daily revenue has roughly the variance of a Poisson count.
            F.try_divide(F.sum("squares"), F.abs(F.sum("revenue"))).alias(
                "revenue_unit"
            ),
            log_mean.alias("log_mean"),
            log_variance.alias("log_variance"),
            sum_recent("sales").alias("past_sales"),
            *[
                ((F.sum(c) + 0.5) / (F.sum("rows") + 1)).alias(f"{c}_rate")
                for c in QUALITY_CHECKS
            ],
        )
    )


def detect_anomalies(
    metrics: DataFrame, baseline: DataFrame, config: AnomalyConfig = AnomalyConfig()
) -> DataFrame:
    """Return alerts (`ALERTS_SCHEMA`) for a stream's daily metrics that deviate from the baseline.

    `score` is the deviation in standard deviations, negative when below expected. Days without
    records count as volume 0. The first and last day may be incomplete, so their volume and revenue
    are not tested. A segment without history is assumed to have low volume and the overall quality
    check failure rates.
    """
    first_day, last_day = (
        metrics.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    baseline = _add_new_segments(baseline, metrics)
    date_spine = baseline.withColumns({"first": first_day, "last": last_day}).select(
        explode_days(F.col("first"), F.col("last")).alias("day"), *_SEGMENT_SCHEMA.names
    )
    filled_metrics = _sum_metrics(
        metrics.unionByName(date_spine, allowMissingColumns=True)
    ).fillna(0)
    checks = (
        equi_join(
            filled_metrics, baseline, _SEGMENT_SCHEMA.names, "inner", null_safe=True
        )
        .withColumns(_build_expected_values(config))
        .withColumn("is_closed", F.col("day") < last_day)
        .select(*METRIC_KEYS, F.inline(F.array(*_build_metric_checks(config))))
    )
    observed = F.col("observed")
    expected = F.col("expected")
    factor = config.min_factor
    exceeds_factor = (observed > expected * factor) | (observed * factor < expected)
    return checks.filter((F.abs("score") >= config.min_score) & exceeds_factor)


def _add_new_segments(baseline: DataFrame, metrics: DataFrame) -> DataFrame:
    """Append a default baseline row, flagged `is_new`, for each segment found only in the stream."""
    observed, known = (
        df.select(*_SEGMENT_SCHEMA.names).distinct() for df in (metrics, baseline)
    )
    overall = baseline.filter("dimension = 'all'")
    rates = {
        f"{check}_rate": overall.agg(F.max(f"{check}_rate")).scalar()
        for check in QUALITY_CHECKS
    }
    new_segments = equi_join(
        observed, known, _SEGMENT_SCHEMA.names, "left_anti", null_safe=True
    )
    new_segments = new_segments.withColumns(
        {"is_new": F.lit(True), "weekday_rows": F.lit([1.0] * 7), **rates}
    )
    return baseline.withColumn("is_new", F.lit(False)).unionByName(
        new_segments, allowMissingColumns=True
    )


def _build_expected_values(config: AnomalyConfig) -> dict[str, Column]:
    """Build each day's expected values from the baseline, adjusted by the stream's trailing window.

    History has one row per order but the stream has one per status, so volume must be calibrated on
    the stream. The trailing window can also raise an expected failure rate, but the increase is
    capped so that a persistent defect keeps alerting.
    """
    segment_window = Window.partitionBy(*_SEGMENT_SCHEMA.names).orderBy("day")
    trailing_window = segment_window.rowsBetween(-config.pace_days, -1)

    def trailing_sum(col: Column | str) -> Column:
        return F.sum(col).over(trailing_window)

    baseline_rows = F.col("weekday_rows")[F.weekday("day")]
    # Use the median, since one day of 100x amounts would skew a mean for weeks.
    revenue_per_order = F.percentile(F.col("revenue") / baseline_rows, 0.5).over(
        trailing_window
    )
    expected = {
        "is_warm": F.col("is_new")
        | (F.row_number().over(segment_window) > config.warm_up_days),
        "due_rows": (trailing_sum("rows") + 1)
        * baseline_rows
        / trailing_sum(baseline_rows),
        "due_revenue": (
            F.abs(revenue_per_order)
            + F.col("revenue_unit") / trailing_sum(baseline_rows)
        )
        * baseline_rows,
        "completed_rate": (trailing_sum("completed") + 0.5)
        / (F.nullifzero(trailing_sum("rows")) + 1),
        "rows_lately": trailing_sum("rows"),
        # Variance inflation factor: an estimate based on few days is itself uncertain.
        "doubt": 1 + baseline_rows / trailing_sum(baseline_rows),
    }
    for check in QUALITY_CHECKS:
        rate = F.col(f"{check}_rate")
        trailing_rate = F.try_divide(trailing_sum(check), trailing_sum("rows"))
        expected[f"{check}_rate"] = F.least(
            F.greatest(rate, trailing_rate), 2 * rate, (1 + rate) / 2
        )
    return expected


def _build_metric_checks(config: AnomalyConfig) -> list[Column]:
    """Build one struct per metric with its observed value, expected value and anomaly score."""
    row_count = F.col("rows")
    sales = F.col("sales")
    past_sales = F.col("past_sales")

    def check_with_warm_up(
        metric: str, observed: Column, expected: Column, deviance: Column
    ) -> Column:
        is_tested = F.col("is_warm") | (observed < expected)
        return _build_metric_check(
            metric, observed, expected, F.when(is_tested, deviance)
        )

    def check_total(metric: str, col: str, unit: Column) -> Column:
        observed = F.col(col)
        expected = F.when(F.col("is_closed"), F.col(f"due_{col}"))
        deviance = _poisson_deviance(
            F.try_divide(observed, unit), F.try_divide(expected, unit)
        )
        return check_with_warm_up(metric, observed, expected, deviance / F.col("doubt"))

    def binomial_deviance(count: Column, rate: Column) -> Column:
        return _poisson_deviance(count, row_count * rate) + _poisson_deviance(
            row_count - count, row_count * (1 - rate)
        )

    completed, rate = F.col("completed"), F.col("completed_rate")
    deviance = binomial_deviance(completed, rate) / (
        1 + F.try_divide(row_count, F.col("rows_lately"))
    )
    metric_checks = [
        check_total("volume", "rows", F.lit(1)),
        check_total("revenue", "revenue", F.col("revenue_unit")),
        check_with_warm_up("completed_orders", completed, row_count * rate, deviance),
    ]
    has_min_sales = F.least(sales, past_sales) >= config.min_sales
    log_mean = F.when(has_min_sales, F.try_divide(F.col("log_sum"), sales))
    variance = F.col("log_variance") * F.try_divide(
        sales + past_sales, sales * 1.0 * past_sales
    )
    deviance = F.try_divide((log_mean - F.col("log_mean")) ** 2, variance)
    metric_checks.append(
        _build_metric_check(
            "revenue_per_order", F.exp(log_mean), F.exp("log_mean"), deviance
        )
    )
    for check in QUALITY_CHECKS:
        failures, rate = F.col(check), F.col(f"{check}_rate")
        observed_rate, deviance = F.try_divide(failures, row_count), binomial_deviance(
            failures, rate
        )
        metric_checks.append(
            _build_metric_check(
                f"{check}_rate",
                observed_rate,
                rate,
                F.when(observed_rate > rate, deviance),
            )
        )
    return metric_checks


def _build_metric_check(
    metric: str, observed: Column, expected: Column, deviance: Column
) -> Column:
    score = F.signum(observed - expected) * F.sqrt(F.abs(deviance))
    return F.struct(
        F.lit(metric).alias("metric"),
        observed.cast("double").alias("observed"),
        expected.alias("expected"),
        score.alias("score"),
    )


def _poisson_deviance(count: Column, mean: Column) -> Column:
    """Return the Poisson deviance, which is like a squared z-score but also valid for small counts."""
    return 2 * (F.zeroifnull(count * F.log(F.try_divide(count, mean))) - count + mean)


def _sum_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*METRIC_KEYS).agg(
        *[F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]
    )
