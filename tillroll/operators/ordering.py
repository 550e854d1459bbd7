"""Row numbers, running totals and lag for groups too large for a single task.

A window function sends each group (or the whole table, if there are no keys) to a single task.
These operators range-partition the rows into evenly sized blocks instead. Windows run within each
block, and a summary with one row per block carries state over from the preceding blocks. The sort
keys must define a total order, with no ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.joins import equi_join, lookup_join
from tillroll.operators.sizing import TINY_BYTES, is_small
from tillroll.sources.folders import materialize

SortKeys = Sequence[Column | str]


def with_row_number(df: DataFrame, order: SortKeys) -> DataFrame:
    """Add `position`, the 1-based row number when sorted by `order`."""
    return with_running_totals(df, order, {"position": F.lit(1)})


def with_running_totals(
    df: DataFrame,
    order: SortKeys,
    terms: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total per group for each named, non-null expression in `terms`."""
    if is_small(df, TINY_BYTES):
        group_window = _cumulative_window(keys, order)
        return df.withColumns(
            {name: F.sum(term).over(group_window) for name, term in terms.items()}
        )
    blocks = _assign_range_blocks(df, [*keys, *order])
    block_keys = [*keys, "_block"]
    offset_cols = {name: f"_before_{name}" for name in terms}
    # This window processes one row per block, so at most one row per shuffle partition.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .select(
            *block_keys,
            *[
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in terms
            ],
        )
    )
    block_window = _cumulative_window(block_keys, order)
    local_totals = blocks.withColumns(
        {name: F.sum(term).over(block_window) for name, term in terms.items()}
    )
    return (
        lookup_join(local_totals, offsets, block_keys, null_safe=True)
        .withColumns(
            {
                name: F.col(name) + F.coalesce(offset_cols[name], F.lit(0))
                for name in terms
            }
        )
        .drop("_block", *offset_cols.values())
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row (null for the first)."""
    row_struct = F.struct(*columns)
    if is_small(df, TINY_BYTES):
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("previous", F.lag(row_struct).over(group_window))
    blocks = _assign_range_blocks(df, [*keys, *order])
    # One row per block, so at most one per shuffle partition: small enough to broadcast.
    boundary_rows = (
        blocks.groupBy("_block")
        .agg(F.max(F.struct(*keys, *order, row_struct.alias("_handed"))).alias("last"))
        .select(
            F.lead("_block").over(Window.orderBy("_block")).alias("_block"),
            *[f"last.{name}" for name in (*keys, "_handed")],
        )
    )
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    return (
        equi_join(
            blocks, F.broadcast(boundary_rows), block_keys, "left", null_safe=True
        )
        .withColumn(
            "previous", F.coalesce(F.lag(row_struct).over(block_window), "_handed")
        )
        .drop("_block", "_handed")
    )


def _cumulative_window(keys: Sequence[str], order: SortKeys) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _assign_range_blocks(df: DataFrame, order: SortKeys) -> DataFrame:
    """Range-partition by `order` and add the partition ID as `_block`.

    The result is materialized because range boundaries are sampled and could change on recompute.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
    )
