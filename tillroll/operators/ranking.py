"""Top-k selection and deduplication by key.

Spark applies these limits in each map task before the shuffle, so a skewed group shuffles at most
`k` rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_col: str, tie_breaker: str, k: int = 10) -> DataFrame:
    """Return the top `k` rows, sorted by `order_col` descending, then `tie_breaker` ascending."""
    return df.orderBy(F.desc(order_col), tie_breaker).limit(k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, with a 1-based `position` column."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order`. Null keys form one group."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_col`. Nulls sort last.

    Ties are broken by the remaining columns, left to right, ascending with nulls last, so the
    result does not depend on input order.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, order_col)]
    return first_per_key(df, keys, latest_first_order(order_col, tie_breakers))


def latest_first_order(order_col: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Build sort keys: `order_col` descending, then `tie_breakers` ascending, all nulls last."""
    return [F.desc_nulls_last(order_col), *map(F.asc_nulls_last, tie_breakers)]
