"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import seconds_since_epoch
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.folders import join_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        join_path(data_dir, f"{table}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into micro-batches of about `batch_bytes`."""
    # The file source requires a directory or a glob; the braces turn a single name into a glob.
    pattern = join_path(data_dir, f"{{{table}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def split_by_arrival_time(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into `num_batches` equal-width `received_at` intervals, earliest first."""
    arrival_time = seconds_since_epoch(F.col("received_at"))
    min_time, max_time = (
        feed_df.agg(F.min(arrival_time), F.max(arrival_time)).fillna(0).first()
    )
    interval = (max_time - min_time) // num_batches + 1
    return [
        feed_df.filter(F.floor((arrival_time - min_time) / interval) == i)
        for i in range(num_batches)
    ]
