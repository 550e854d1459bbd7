"""Joins between a large, skewed fact table and a dimension table of unknown size."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import TASK_ROWS, Sized, sized
from tillroll.sources.folders import materialize

# A key outside the 10,000 most frequent holds under 0.01% of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key with exactly enough rows to fill one task.
_SAMPLES_PER_TASK = 100


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `facts` to `dimension` on shared key columns, handling skew in the facts.

    A dimension known to be small is broadcast. Otherwise both sides are shuffled, and hot keys,
    including null, are salted across as many tasks as they need. `how` is left, inner, left_semi or
    left_anti. Pass a `Sized` dimension to reuse one size check across several joins.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if not isinstance(dimension, Sized):
        dimension = sized(dimension)
    if dimension.fits_broadcast:
        return equi_join(facts, F.broadcast(dimension.rows), keys, how, null_safe)
    return _salted_join(facts, dimension.rows, keys, how, null_safe)


def flag_matches(
    facts: DataFrame, dimension: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's key is in the dimension. Duplicate keys cause no fan-out."""
    distinct_keys = dimension.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(facts, distinct_keys, [key]).fillna({flag_col: False})


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns, keeping the left side's keys and column order."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return keys estimated to exceed `rows_per_task` rows, with their salt bucket count in `_slices`.

    Sampling only affects partitioning, never the join result. The output is materialized so that
    both sides of the join, and any retry, see the same keys.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_buckets = (
        F.ceil(F.count("*") / (fraction * rows_per_task)).cast("int").alias("_slices")
    )
    bucket_counts = (
        facts.select(*keys).sample(fraction, seed=1).groupBy(*keys).agg(num_buckets)
    )
    return materialize(
        bucket_counts.filter("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    hot_keys = F.broadcast(find_hot_keys(facts, keys, TASK_ROWS.of(facts)))
    num_buckets = F.coalesce(F.col("_slices"), F.lit(1))
    # Hashing the row content spreads rows within a partition, and the partition ID spreads duplicate
    # rows across partitions. Both are deterministic on task retry.
    hashable_cols = [
        name for name, dtype in facts.dtypes if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_buckets)
    salted_facts = equi_join(facts, hot_keys, keys, "left", null_safe=True).select(
        *facts.columns, salt.alias("_salt")
    )
    replicated_dimension = equi_join(
        dimension, hot_keys, keys, "left", null_safe=True
    ).select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_salt"),
    )
    return equi_join(
        salted_facts, replicated_dimension, [*keys, "_salt"], how, null_safe
    ).drop("_salt")
