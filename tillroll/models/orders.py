"""Order-level models for amount imputation and refund risk.

Both models are multiplicative, with one effect per product, customer and so on. Each effect is a
grouped aggregate over the residuals of the previous ones, so they scale to any number of customers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.status import COMPLETED, REFUNDED
from tillroll.models.holdout import Learned, classifier_quality, days_before, figures
from tillroll.operators.joins import lookup_join
from tillroll.operators.medians import compute_group_medians
from tillroll.operators.sizing import Sized, measured, sized
from tillroll.plans.enrichment import deduplicate_products
from tillroll.sources.folders import materialize

_ORDER_COLUMNS = ("order_id", "customer_id", "product", "order_date")
# Amounts beyond this log distance from the product median are bulk orders or data entry errors.
_SINGLE_UNIT_BAND = 0.4


def impute_amounts(orders: DataFrame, cutoff: date | None) -> Learned:
    """Impute missing amounts in typed orders, and predict holdout amounts to evaluate the model.

    The product median is adjusted for price drift, for the customer's typical order size, and then
    for the remaining per-product bias. Effects are medians of log ratios, so they are robust to
    misplaced decimal points.
    """
    amount, age = F.col("amount"), F.col("age")
    orders = orders.filter(F.isnotnull("product")).withColumn(
        "age", days_before(cutoff)
    )
    orders = materialize(orders.select(*_ORDER_COLUMNS, amount, age))
    train_df = orders.filter((age > 0) & (amount > 0))
    medians = measured(
        compute_group_medians(train_df, ["product"], "amount", "median_amount")
    )
    log_ratio = F.log(amount) - F.log("median_amount")
    train_df = lookup_join(train_df, medians, ["product"], "inner")
    single_unit_df = train_df.filter(F.abs(log_ratio) < _SINGLE_UNIT_BAND)
    trend = figures(
        single_unit_df,
        slope=F.regr_slope(log_ratio, age),
        age=F.avg(age),
        gap=F.avg(log_ratio),
        oldest=F.max(age),
    )
    trend = {name: value or 0.0 for name, value in trend.items()}
    # Undated orders get the mean age, and the trend is not extrapolated past the oldest order seen.
    clamped_age = F.least(F.coalesce(age, F.lit(trend["age"])), F.lit(trend["oldest"]))
    log_estimate = (
        F.log("median_amount")
        + trend["gap"]
        + trend["slope"] * (clamped_age - trend["age"])
    )

    role = F.when(amount.isNull(), "fill").when((amount > 0) & (age <= 0), "test")
    scoring_df = orders.withColumn("role", role).filter(F.isnotnull("role"))
    scoring_df = lookup_join(scoring_df, medians, ["product"], "inner")
    for key in ("customer_id", "product"):
        effects = _estimate_shrunk_residuals(
            train_df, key, F.log(amount) - log_estimate
        )
        train_df = lookup_join(train_df, effects, [key])
        scoring_df = lookup_join(scoring_df, effects, [key])
        log_estimate += F.zeroifnull(f"{key}_effect")
    predictions = materialize(
        scoring_df.select(
            *_ORDER_COLUMNS,
            "role",
            amount.alias("known_amount"),
            "median_amount",
            F.exp(log_estimate).alias("predicted_amount"),
        )
    )

    def mean_abs_log_error(col: str) -> Column:
        return F.avg(F.abs(F.log(col) - F.log("known_amount")))

    metrics = figures(
        predictions,
        held_out_rows=F.count("known_amount"),
        log_error=mean_abs_log_error("predicted_amount"),
        median_log_error=mean_abs_log_error("median_amount"),
    )
    return Learned(predictions, metrics)


def predict_refunds(
    orders: DataFrame, products: DataFrame, cutoff: date | None
) -> Learned:
    """Predict the refund probability of each sale on or after the cutoff.

    The overall refund rate is multiplied by a relative risk for the category, the product and the
    customer. Keys not seen in training have a relative risk of 1.
    """
    sales = orders.filter(F.col("status").isin(COMPLETED, REFUNDED)).select(
        *_ORDER_COLUMNS,
        (F.col("status") == REFUNDED).alias("refunded"),
        days_before(cutoff).alias("age"),
    )
    sales = materialize(lookup_join(sales, deduplicate_products(products), ["product"]))
    train_df = sales.filter("age > 0")
    holdout_df = sales.filter("age <= 0")
    overall = figures(
        train_df, rate=(F.count_if("refunded") + 0.5) / (F.count("*") + 1)
    )
    probability = F.lit(overall["rate"])
    for key in ("category", "product", "customer_id"):
        risks = _estimate_relative_risks(train_df, key, probability)
        train_df = lookup_join(train_df, risks, [key])
        holdout_df = lookup_join(holdout_df, risks, [key])
        probability = F.least(
            probability * F.coalesce(f"{key}_risk", F.lit(1.0)), F.lit(0.99)
        )
    predictions = materialize(
        holdout_df.select(
            *_ORDER_COLUMNS, "refunded", probability.alias("refund_probability")
        )
    )
    return Learned(
        predictions, classifier_quality(predictions, "refunded", "refund_probability")
    )


def _estimate_shrunk_residuals(
    train_df: DataFrame, key: str, residual: Column
) -> Sized:
    """Estimate the approximate median `residual` per key, shrunk towards 0 for keys with few orders."""
    effect = (
        F.percentile_approx(residual, 0.5, 100) * F.count("*") / (F.count("*") + 0.5)
    )
    grouped = train_df.filter(F.isnotnull(key)).groupBy(key)
    return measured(grouped.agg(effect.alias(f"{key}_effect")))


def _estimate_relative_risks(
    train_df: DataFrame, key: str, probability: Column
) -> Sized:
    """Estimate the observed-to-expected refund ratio per key, shrunk towards 1 by empirical Bayes.

    The more the variance between keys exceeds sampling noise, the weaker the shrinkage.
    """
    observed, expected = F.col("seen"), F.col("due")
    counts = materialize(
        train_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count_if("refunded").alias("seen"),
            F.sum(probability).alias("due"),
            F.sum(probability * (1 - probability)).alias("noise"),
        )
    )
    excess_variance = F.sum(
        ((observed - expected) ** 2 - F.col("noise")) / (expected + 1) ** 2
    )
    variance = F.greatest(
        F.try_divide(excess_variance, F.sum((expected / (expected + 1)) ** 2)),
        F.lit(0.01),
    )
    prior = counts.agg(1 / variance).scalar()
    return sized(
        counts.select(
            key, ((observed + prior) / (expected + prior)).alias(f"{key}_risk")
        )
    )
