"""Quarantine raw orders that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.quality import validate_orders
from tillroll.sources.folders import join_path


def quarantine_orders(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid orders and quarantined orders with their failure reasons; return scans of both.

    A single pass writes the partitions `checked_orders/table=sound` and
    `checked_orders/table=quarantine`, so they always come from the same input and together contain
    exactly its rows.
    """
    partition_value = F.when(F.col("reasons") == "", "sound").otherwise("quarantine")
    validated = validate_orders(raw_orders, customers, products).withColumn(
        "table", partition_value
    )
    path = join_path(out_dir, "checked_orders")
    writer = validated.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="table")
    stored = raw_orders.sparkSession.read.schema(validated.schema).parquet(path)
    valid_orders = stored.filter(F.col("table") == "sound").select(raw_orders.columns)
    return valid_orders, stored.filter(F.col("table") == "quarantine").drop("table")
