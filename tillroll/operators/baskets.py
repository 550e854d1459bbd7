"""Item co-occurrence counting and frequent itemset mining.

A baskets DataFrame has a unique `basket` key and `items`, an ascending array of distinct integers.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import sized
from tillroll.sources.folders import materialize

# Each basket that is counted separately takes one bit of a bigint mask.
_MASK_BITS = 63
# Number of items a task buffers before counting; bounds its memory use.
_CHUNK_ITEMS = 8_000_000


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    exploded = baskets.select(F.explode("items").alias("item"))
    return exploded.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs `item_a` < `item_b` found in at least `min_count` baskets, with exact counts.

    Baskets are never exploded into pairs. Each task multiplies its partition of the sparse
    basket-item matrix by its transpose and emits only partial counts. The largest baskets would make
    that product dense, so they are excluded: as long as there are fewer than `min_count` of them,
    every frequent pair also occurs elsewhere. Their counts are added back from one bitmask per item.
    """
    largest_first = [F.size("items").desc(), "basket"]
    largest_baskets = baskets.orderBy(*largest_first).limit(
        min(min_count - 1, _MASK_BITS)
    )
    masks = (
        largest_baskets.withColumn(
            "bit", F.row_number().over(Window.orderBy("basket")) - 1
        )
        .select(F.explode("items").alias("item"), "bit")
        .groupBy("item")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    )
    pairs = (
        baskets.join(
            F.broadcast(largest_baskets.select("basket")), "basket", "left_anti"
        )
        .filter(F.size("items") > 1)
        .select("items")
        .mapInArrow(
            _make_cooccurrence_counter(_CHUNK_ITEMS),
            "item_a int, item_b int, baskets long",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, masks.toDF(f"item_{side}", f"mask_{side}"), [f"item_{side}"]
        )
    excluded_count = F.coalesce(
        F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))), F.lit(0)
    )
    totals = pairs.select(
        "item_a", "item_b", (F.col("baskets") + excluded_count).alias("baskets")
    )
    return totals.filter(F.col("baskets") >= min_count)


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every `itemset`, of any size, found in at least `min_count` baskets, with exact counts.

    Itemsets grow by one item per pass, and only by items that form a frequent pair with every
    member. Each pass is a plain count, so unlike FP-growth no task holds all baskets of one item.
    """
    item_counts = materialize(
        count_items(baskets).filter(F.col("baskets") >= min_count)
    )
    frequent_items = item_counts.agg(F.sort_array(F.collect_list("item"))).scalar()
    pruned = baskets.withColumn("items", F.array_intersect(frequent_items, "items"))
    pruned = materialize(pruned.filter(F.size("items") > 1))
    pairs = materialize(find_frequent_pairs(pruned, min_count))
    adjacency = sized(
        pairs.groupBy(F.col("item_a").alias("item")).agg(
            F.collect_list("item_b").alias("partners")
        )
    )

    def extend_itemsets(prefixes: DataFrame) -> DataFrame:
        exploded = prefixes.withColumn("item", F.explode("rest"))
        return exploded.withColumn("itemset", F.array_append("itemset", F.col("item")))

    def prune_extensions(candidates: DataFrame) -> DataFrame:
        extensions = F.array_intersect("partners", "rest").alias("rest")
        return lookup_join(candidates, adjacency, ["item"], "inner").select(
            "itemset", extensions
        )

    levels = [
        item_counts.select(F.array("item").alias("itemset"), "baskets"),
        pairs.select(F.array("item_a", "item_b").alias("itemset"), "baskets"),
    ]
    empty_prefixes = pruned.select(F.array().cast("array<int>"), "items").toDF(
        "itemset", "rest"
    )
    candidates = extend_itemsets(prune_extensions(extend_itemsets(empty_prefixes)))
    while not levels[-1].isEmpty():
        frequent = lookup_join(
            candidates, levels[-1].select("itemset"), ["itemset"], "left_semi"
        )
        candidates = extend_itemsets(
            materialize(prune_extensions(frequent).filter(F.size("rest") > 0))
        )
        counts = candidates.groupBy("itemset").agg(F.count("*").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
    return reduce(DataFrame.union, levels)


def _make_cooccurrence_counter(chunk_items: int) -> Callable:
    """Return a `mapInArrow` function that counts pairs; nested so workers need not import this module."""

    def count_chunk(chunk: list[pa.Array]) -> Iterator[tuple]:
        item_lists = pa.concat_arrays(chunk)
        items = item_lists.flatten().to_numpy()
        basket_sizes = item_lists.value_lengths().to_numpy()
        num_following = (
            np.repeat(np.cumsum(basket_sizes), basket_sizes) - np.arange(len(items)) - 1
        )
        sort_order = np.argsort(items, kind="stable")
        for positions in np.split(
            sort_order, np.flatnonzero(np.diff(items[sort_order])) + 1
        ):
            lengths = num_following[positions]
            paired_indices = np.repeat(
                positions + 1 - np.cumsum(lengths) + lengths, lengths
            ) + np.arange(lengths.sum())
            paired_items, counts = np.unique(items[paired_indices], return_counts=True)
            yield np.full_like(paired_items, items[positions[0]]), paired_items, counts

    def chunk_by_size(parts: Iterator, size_fn: Callable, limit: int) -> Iterator[list]:
        buffer, buffer_size = [], 0
        for part in parts:
            buffer.append(part)
            buffer_size += size_fn(part)
            if buffer_size >= limit:
                yield buffer
                buffer, buffer_size = [], 0
        if buffer_size:
            yield buffer

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_lists = (batch.column(0) for batch in batches)
        for chunk in chunk_by_size(
            item_lists, lambda part: len(part.flatten()), chunk_items
        ):
            for pair_counts in chunk_by_size(
                count_chunk(chunk), lambda part: len(part[0]), 100_000
            ):
                columns = [np.concatenate(arrays) for arrays in zip(*pair_counts)]
                yield pa.record_batch(columns, names=["item_a", "item_b", "baskets"])

    return count_pairs
