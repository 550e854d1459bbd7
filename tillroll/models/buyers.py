"""Customer churn prediction, spend prediction and RFM segmentation.

Both predictive models compute point-in-time features from each customer's earlier orders and take
their labels from the following period. They are trained on the period that ends at the cutoff and
evaluated on the one that starts there.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.models.holdout import (
    HOLDOUT_DAYS,
    Learned,
    classifier_quality,
    days_before,
    figures,
    with_mean_rank,
)
from tillroll.plans.reports import filter_dated_purchases
from tillroll.sources.folders import materialize

_LOOKBACK_DAYS = (30, 90, 365)


def predict_churn(
    orders: DataFrame, cutoff: date | None, holdout_days: int = HOLDOUT_DAYS
) -> Learned:
    """Predict each existing customer's churn probability with logistic regression.

    A customer has churned if they have no completed order on or after the cutoff.
    """
    snapshots = _build_feature_snapshots(
        orders.withColumn("amount", F.lit(None)), cutoff, holdout_days
    )
    churned = F.col("later_orders") == 0
    predictions = materialize(
        _fit_and_predict(snapshots, churned.cast("double"), "binomial").select(
            "customer_id",
            churned.alias("churned"),
            F.col("prediction").alias("churn_probability"),
        )
    )
    return Learned(
        predictions, classifier_quality(predictions, "churned", "churn_probability")
    )


def predict_spend(
    orders: DataFrame, cutoff: date | None, holdout_days: int = HOLDOUT_DAYS
) -> Learned:
    """Predict each existing customer's spend on or after the cutoff.

    Poisson regression predicts the order count. Order value is the customer's own average, shrunk
    towards the global average with a prior weight of one order.
    """
    snapshots = _build_feature_snapshots(orders, cutoff, holdout_days)
    global_avg = (
        snapshots.filter("held_out").agg(F.sum("spend") / F.sum("orders")).scalar()
    )
    order_value = F.greatest(
        (F.col("spend") + global_avg) / (F.col("orders") + 1), F.lit(0.0)
    )
    predictions = materialize(
        _fit_and_predict(
            snapshots, F.col("later_orders").cast("double"), "poisson"
        ).select(
            "customer_id",
            F.col("later_spend").alias("actual_spend"),
            (F.col("prediction") * order_value).alias("predicted_spend"),
        )
    )
    ranked = with_mean_rank(
        with_mean_rank(predictions, "actual_spend", "x"), "predicted_spend", "y"
    )
    metrics = figures(
        ranked,
        held_out_rows=F.count("*"),
        rank_correlation=F.try_divide(
            F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
        ),
        predicted_total=F.sum("predicted_spend"),
        actual_total=F.sum("actual_spend"),
    )
    return Learned(predictions, metrics)


def segment_customers(
    customer_spend: DataFrame, num_segments: int = 5, seed: int = 1
) -> Learned:
    """Cluster customers with a dated order by k-means on standardised log recency, frequency and spend."""
    features = {
        "recency_z": F.log1p("days_inactive"),
        "frequency_z": F.log1p("order_rows"),
        "spend_z": F.log1p(F.greatest("total_spend", F.lit(0.0))),
    }
    dated_customers = customer_spend.filter(F.isnotnull("last_order_date"))
    features_df = materialize(
        dated_customers.withColumns(features).select("customer_id", *features)
    )
    stats = figures(
        features_df,
        customers=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in features},
        **{f"deviation_{name}": F.stddev_pop(name) for name in features},
    )
    non_constant_cols = [name for name in features if stats[f"deviation_{name}"]]
    scaled = features_df.withColumns(
        dict.fromkeys(features, F.lit(0.0))
        | {
            c: (F.col(c) - stats[f"mean_{c}"]) / stats[f"deviation_{c}"]
            for c in non_constant_cols
        }
    )
    if not non_constant_cols:
        return Learned(
            scaled.withColumn("segment", F.lit(0)), {"unexplained_share": None}
        )
    vectors = VectorAssembler(
        inputCols=non_constant_cols, outputCol="features"
    ).transform(scaled)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.005, predictionCol="segment"
    )
    model = kmeans.fit(vectors)
    unexplained_share = model.summary.trainingCost / (
        stats["customers"] * len(non_constant_cols)
    )
    return Learned(
        model.transform(vectors).drop("features"),
        {"unexplained_share": unexplained_share},
    )


def _build_feature_snapshots(
    orders: DataFrame, cutoff: date | None, holdout_days: int
) -> DataFrame:
    """Build customer features and labels as of the cutoff (holdout) and one period earlier (training)."""
    age = F.col("age")
    in_feature_window = age > 0
    in_label_window = age <= 0
    period_days = holdout_days + 1
    return materialize(
        filter_dated_purchases(orders)
        .select("customer_id", "amount", days_before(cutoff).alias("age"))
        .withColumn("held_out", F.explode(F.lit([True, False])))
        .filter(F.col("held_out") | in_feature_window)
        .withColumn("age", F.when(F.col("held_out"), age).otherwise(age - period_days))
        .groupBy("customer_id", "held_out")
        .agg(
            F.count_if(in_feature_window).alias("orders"),
            money_sum(where=in_feature_window).cast("double").alias("spend"),
            F.min(F.when(in_feature_window, age)).alias("recency"),
            F.max(age).alias("tenure"),
            *[
                F.count_if(age.between(1, days)).alias(f"orders_{days}")
                for days in _LOOKBACK_DAYS
            ],
            F.count_if(in_label_window).alias("later_orders"),
            money_sum(where=in_label_window).cast("double").alias("later_spend"),
        )
        .filter("orders > 0")
    )


def _fit_and_predict(snapshots: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit a GLM on the training snapshots and return the holdout snapshots with a `prediction`."""
    # Orders per day while the customer was active; `log_overdue` scales recency by this rate.
    order_rate = F.col("orders") / (F.col("tenure") - F.col("recency") + HOLDOUT_DAYS)
    count_cols = [
        "orders",
        "recency",
        "tenure",
        *[f"orders_{days}" for days in _LOOKBACK_DAYS],
    ]
    features = {f"log_{name}": F.log1p(name) for name in count_cols}
    features |= {
        "log_pace": F.log(order_rate),
        "log_overdue": F.log1p(order_rate * F.col("recency")),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(snapshots.withColumns(features | {"label": label}))
    train_df = assembled.filter("NOT held_out")
    holdout_df = assembled.filter("held_out")
    label_stats = figures(
        train_df, rows=F.count("*"), mean=F.avg("label"), spread=F.var_pop("label")
    )
    if label_stats["rows"] <= len(features) or not label_stats["spread"]:
        fallback = 0.5 if label_stats["mean"] is None else label_stats["mean"]
        return holdout_df.withColumn("prediction", F.lit(fallback))
    model = GeneralizedLinearRegression(
        family=family, regParam=1e-3, tol=1e-2, maxIter=15
    )
    return model.fit(train_df).transform(holdout_df)
