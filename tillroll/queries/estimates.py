"""Sketch-based approximate queries and weighted sampling."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import estimates
from tillroll.queries.shop import Shop
from tillroll.sources.folders import join_path, resolve_output_dir


def approx_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each product's order amounts."""
    return estimates.approx_product_medians(Shop(spark, data_dir).raw_orders)


def approx_regional_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per region and month, then use them to estimate longer periods."""
    shop = Shop(spark, data_dir)
    sketches = estimates.build_monthly_buyer_sketches(shop.typed_orders, shop.customers)
    path = join_path(resolve_output_dir(spark, out_dir), "buyer_summaries")
    sketches.write.parquet(path, mode="overwrite")
    return estimates.estimate_regional_buyers(
        spark.read.schema(sketches.schema).parquet(path)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active (not churned) customers for each day."""
    return estimates.approx_active_customers(Shop(spark, data_dir).typed_orders)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for at least 1% of raw orders."""
    return estimates.approx_heavy_keys(
        Shop(spark, data_dir).raw_orders, ["customer_id", "product"]
    )


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 100 cleaned orders from each month and status."""
    return estimates.audit_order_sample(Shop(spark, data_dir).orders)
