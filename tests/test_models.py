"""Evaluate models on holdout data with metrics computed independently of the models' reports."""

import csv
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    order,
    collect_rows,
    run_sql,
    sample_data_dir,
)
from tillroll.models import forecast, orders
from tillroll.plans.enrichment import join_products
from tillroll.queries.shop import Shop

CUTOFF_SQL = "(SELECT anchor - 90 FROM anchor_date)"


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


def read_model_metrics(output_dir, name: str) -> dict[str, float]:
    (part_file,) = (output_dir / f"{name}_quality.csv").glob("part-*")
    (metrics,) = csv.DictReader(part_file.read_text().splitlines())
    return {key: float(value) for key, value in metrics.items()}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return float(np.mean(np.sign(differences)) + 1) / 2


def activity_after_cutoff(data_dir: str) -> list[tuple]:
    """Return the ID, churn label and spend on or after the cutoff for each pre-cutoff buyer."""
    statement = f"""
        -- uses: purchases, anchor_date
        SELECT customer_id, max(order_date) < {CUTOFF_SQL},
               coalesce(sum(money) FILTER (order_date >= {CUTOFF_SQL}), 0)::DOUBLE
        FROM purchases GROUP BY customer_id HAVING min(order_date) < {CUTOFF_SQL}
    """
    return collect_rows(run_sql(data_dir, statement))


def test_holdout_data_does_not_leak_into_forecast(spark, awkward_dir):
    shop = Shop(spark, awkward_dir)
    anchor_date = date(2025, 11, 30)
    multiplier = F.when(F.col("order_date") > anchor_date - timedelta(28), 3).otherwise(
        1
    )
    baseline_df, perturbed_df = (
        forecast.forecast_revenue(
            join_products(orders_df, shop.products), F.lit(anchor_date)
        )
        .rows.where(F.isnotnull("actual_revenue"))
        .drop("actual_revenue")
        for orders_df in (
            shop.orders,
            shop.orders.withColumn("amount", F.col("amount") * multiplier),
        )
    )
    assert_same_rows(baseline_df, perturbed_df)
