"""Daily revenue forecasts per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.holdout import Learned, figures
from tillroll.plans.revenue import daily_revenue, without_gaps
from tillroll.sources.folders import materialize

# 52 weeks, so that the same day a year earlier falls on the same weekday.
_SEASONAL_PERIOD_DAYS = 364
# Trailing window of observed days used to estimate a category's level.
_LEVEL_WINDOW_DAYS = 28
# Half-width of the centred three-week moving average that smooths last year's revenue.
_SEASONAL_HALF_WINDOW_DAYS = 10


def forecast_revenue(
    order_lines: DataFrame, anchor: Column, horizon: int = 28
) -> Learned:
    """Forecast the `horizon` days after the anchor date and backtest on the `horizon` days up to it.

    A forecast is the product of the category's recent level, a weekday factor and a yearly seasonal
    factor from the same days a year earlier. Both factors are pooled across categories, since a
    small category alone is too noisy. Each forecast uses only earlier data.
    """
    if not 0 < horizon <= _SEASONAL_PERIOD_DAYS - _SEASONAL_HALF_WINDOW_DAYS:
        raise ValueError(
            f"The horizon must be 1 to {_SEASONAL_PERIOD_DAYS - _SEASONAL_HALF_WINDOW_DAYS} days"
        )
    sales = materialize(
        daily_revenue(order_lines, "category").withColumn("anchor", F.lit(anchor))
    )
    anchor = sales.agg(F.max("anchor")).scalar()
    start_date = F.least(
        sales.agg(F.min("order_date")).scalar(), F.date_sub(anchor, horizon + 7)
    )
    days_ahead = F.col("ahead")
    daily_df = materialize(
        without_gaps(
            sales.drop("anchor"), "category", start_date, F.date_add(anchor, horizon)
        )
        .withColumn("ahead", F.datediff("order_date", anchor))
        .withColumn("is_test", F.explode(F.lit([True, False])))
        .withColumn(
            "ahead", days_ahead + F.when(F.col("is_test"), horizon).otherwise(0)
        )
        .filter(days_ahead <= horizon)
        .withColumn("revenue", F.col("revenue").cast("double"))
        .withColumn("known", F.when(days_ahead <= 0, F.col("revenue")))
    )
    series_window = Window.partitionBy("is_test", "category")
    weekday_window = Window.partitionBy("is_test", "category", F.weekday("order_date"))
    level = F.try_divide(
        F.sum("known").over(series_window),
        F.sum(F.when(days_ahead <= 0, F.col("shape"))).over(series_window),
    )
    forecasts = materialize(
        daily_df.filter(days_ahead > -_LEVEL_WINDOW_DAYS)
        .join(_compute_seasonal_factors(daily_df), ["is_test", "ahead"])
        .withColumn("forecast_revenue", F.greatest(level * F.col("shape"), F.lit(0.0)))
        .withColumn(
            "last_week",
            F.max(F.when(days_ahead > -7, F.col("known"))).over(weekday_window),
        )
        .filter(days_ahead > 0)
    )
    metrics = figures(
        forecasts.filter("is_test"),
        absolute_error=F.sum(F.abs(F.col("forecast_revenue") - F.col("revenue"))),
        repeated_week_error=F.sum(F.abs(F.col("last_week") - F.col("revenue"))),
    )
    predictions = forecasts.select(
        "category",
        F.col("order_date").alias("forecast_date"),
        F.when(F.col("is_test"), F.col("revenue")).alias("actual_revenue"),
        "forecast_revenue",
    )
    return Learned(predictions, metrics)


def _compute_seasonal_factors(daily_df: DataFrame) -> DataFrame:
    """Compute each day's combined weekday and yearly seasonal factor, pooled across categories."""
    totals = daily_df.groupBy("is_test", "ahead").agg(F.sum("known").alias("known"))
    full_window = Window.partitionBy("is_test")
    prior_year_window = full_window.orderBy("ahead").rangeBetween(
        -_SEASONAL_PERIOD_DAYS - _SEASONAL_HALF_WINDOW_DAYS,
        -_SEASONAL_PERIOD_DAYS + _SEASONAL_HALF_WINDOW_DAYS,
    )

    def ratio_to_mean(window) -> Column:
        factor = F.try_divide(
            F.avg("known").over(window), F.avg("known").over(full_window)
        )
        return F.greatest(F.coalesce(factor, F.lit(1.0)), F.lit(0.0))

    weekday_factor = ratio_to_mean(Window.partitionBy("is_test", F.pmod("ahead", 7)))
    # Clamp the factor so that a short or interrupted history is not mistaken for seasonality.
    yearly_factor = F.least(
        F.greatest(ratio_to_mean(prior_year_window), F.lit(0.5)), F.lit(3.0)
    )
    has_prior_year = (
        F.min("ahead").over(full_window)
        <= -_SEASONAL_PERIOD_DAYS - _LEVEL_WINDOW_DAYS - _SEASONAL_HALF_WINDOW_DAYS
    )
    seasonal_factor = weekday_factor * F.when(has_prior_year, yearly_factor).otherwise(
        1.0
    )
    return totals.select("is_test", "ahead", seasonal_factor.alias("shape"))
