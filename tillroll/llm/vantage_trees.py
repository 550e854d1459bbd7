"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each tree node (Yianilos, 1993) partitions its fingerprints by distance to a vantage point. By the
triangle inequality, if two fingerprints are within `reach` of each other, their distances to that
point differ by at most `reach`. The inner child takes distances up to `radius + reach` and the
outer child takes distances above `radius`, so pairs never need to be compared across children.

The cost comes from the overlap between children, which shrinks as `reach` decreases. The bits are
therefore split into `max_distance // 2 + 1` contiguous bands with one tree each: matching
fingerprints differ by at most one bit in at least one band.

A single pass routes all fingerprints through the upper levels, which is enough unless the data is
skewed. Oversized nodes are then split using their distance histograms until each is a shard that
fits in one task. That task builds the rest of the tree locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.hashing import splitmix64
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import measured
from tillroll.sources.folders import materialize

SHARD_SIZE = 50_000
_LEAF_SIZE = 256
_VANTAGE_POINT_TRIALS = 3
# Split only if the children's combined pair count is at most this fraction of the parent's.
_MAX_SPLIT_COST_RATIO = 0.9


@dataclass(frozen=True)
class _HammingMetric:
    """Hamming distance over the bits in `mask`, with `reach` as the maximum match distance."""

    mask: int
    reach: int


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    `fingerprints` must have a single column of non-null longs. Every pair within `max_distance`
    bits is found, but each shard emits at most one edge per member, so dense clusters never
    produce all of their pairs.
    """
    if not 0 <= max_distance < 64 or shard_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and shard_size positive")
    trees = _build_tree_metrics(max_distance)
    distinct_fingerprints = materialize(fingerprints.toDF("fingerprint").distinct())
    # Target half the shard size to leave headroom for unbalanced splits.
    route = partial(
        _route_to_nodes, trees, shard_size / 2 / max(distinct_fingerprints.count(), 1)
    )
    members = distinct_fingerprints.mapInArrow(
        route, "fingerprint long, tree int, node long"
    )
    shards = _assign_shards(members, trees, shard_size)

    def find_edges(shard: pa.Table) -> pa.Table:
        metric = trees[shard["tree"][0].as_py()]
        return _find_shard_edges(shard["fingerprint"].to_numpy(), metric, max_distance)

    return shards.groupBy("tree", "node").applyInArrow(find_edges, "a long, b long")


def _build_tree_metrics(max_distance: int) -> list[_HammingMetric]:
    num_trees = max_distance // 2 + 1
    bounds = [2 ** (64 * i // num_trees) for i in range(num_trees + 1)]
    return [
        _HammingMetric(high - low, max_distance // num_trees)
        for low, high in zip(bounds, bounds[1:])
    ]


def _route_to_nodes(
    trees: list[_HammingMetric], share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Descend each tree until a node's expected fraction of all fingerprints is at most `share`.

    Each node id is a hash that also serves as the node's vantage point. Distances to a random
    point are binomially distributed, so the median is known without scanning the data.
    """
    for batch in batches:
        for tree_id, tree in enumerate(trees):
            num_bits = tree.mask.bit_count()
            radius = (num_bits - tree.reach) // 2
            inner_share = (
                sum(math.comb(num_bits, d) for d in range(radius + tree.reach + 1))
                / 2**num_bits
            )
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            nodes = splitmix64(np.full(len(points), tree_id))
            for _ in range(math.ceil(math.log(share, inner_share))):
                distances = np.bitwise_count((points ^ nodes) & np.uint64(tree.mask))
                inner = distances <= radius + tree.reach
                outer = distances > radius
                points = np.concatenate([points[inner], points[outer]])
                nodes = splitmix64(np.concatenate([nodes[inner], ~nodes[outer]]))
            tree_ids = np.full(len(points), tree_id, np.int32)
            columns = [points.view(np.int64), tree_ids, nodes.view(np.int64)]
            yield pa.record_batch(columns, ["fingerprint", "tree", "node"])


def _assign_shards(
    members: DataFrame, trees: list[_HammingMetric], shard_size: int
) -> DataFrame:
    """Split nodes level by level until each fits in `shard_size` or is not worth splitting."""
    masks = np.array([tree.mask for tree in trees], np.uint64).view(np.int64)
    reach = trees[0].reach
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("node"))
    distance = F.bit_count(diff_bits.bitwiseAND(F.lit(masks)[F.col("tree")]))
    child_ids = F.sequence(
        (distance > F.col("radius") + reach).cast("int"),
        (distance > F.col("radius")).cast("int"),
    )
    shard_dfs = []
    while True:
        members = materialize(members)
        histograms = members.groupBy("node", distance.alias("distance")).count()
        splits = measured(_choose_splits(histograms, reach, shard_size))
        joined = lookup_join(members, splits, ["node"])
        shard_dfs.append(
            _assign_child_nodes(joined.filter("radius IS NULL"), _tile_node(shard_size))
        )
        if splits.rows.filter("radius IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, shard_dfs)
        members = _assign_child_nodes(joined.filter("radius IS NOT NULL"), child_ids)


def _choose_splits(histograms: DataFrame, reach: int, shard_size: int) -> DataFrame:
    """Return each node's `size` and the `radius` minimizing its pair count (null if not split)."""
    node_window = Window.partitionBy("node")
    cumulative_window = partial(
        node_window.orderBy("distance").rangeBetween, Window.unboundedPreceding
    )
    size = F.sum("count").over(node_window)
    inner_share = F.sum("count").over(cumulative_window(reach)) / size
    outer_share = 1 - F.sum("count").over(cumulative_window(0)) / size
    candidate_split = F.struct(
        (inner_share**2 + outer_share**2).alias("pairs"), "distance"
    )
    should_split = (F.col("size") > shard_size) & (
        F.min("cut")["pairs"] <= _MAX_SPLIT_COST_RATIO
    )
    return (
        histograms.select("node", size.alias("size"), candidate_split.alias("cut"))
        .groupBy("node", "size")
        .agg(F.when(should_split, F.min("cut")["distance"]).alias("radius"))
    )


def _tile_node(shard_size: int) -> Column:
    """Return shard ids for the members of a terminal node.

    A node too dense to split is hashed into buckets, with one shard per pair of buckets.
    """
    num_buckets = F.ceil(F.col("size") / shard_size)
    bucket = F.pmod(F.xxhash64("fingerprint"), num_buckets)
    return F.transform(
        F.sequence(F.lit(0), num_buckets - 1),
        lambda other: F.least(bucket, other) * num_buckets + F.greatest(bucket, other),
    )


def _assign_child_nodes(members: DataFrame, child_ids: Column) -> DataFrame:
    exploded = members.withColumn("child", F.explode(child_ids))
    return exploded.select(
        "fingerprint", "tree", F.xxhash64("node", "child").alias("node")
    )


def _find_shard_edges(
    fingerprints: np.ndarray, metric: _HammingMetric, max_distance: int
) -> pa.Table:
    points = np.sort(fingerprints)
    indices = np.arange(len(points))
    parents = indices.copy()
    for leaf in _iter_leaves(
        points.view(np.uint64), [metric, _HammingMetric(2**64 - 1, max_distance)]
    ):
        values = points[leaf].view(np.uint64)
        for left_start in range(0, len(leaf), _LEAF_SIZE):
            for right_start in range(left_start, len(leaf), _LEAF_SIZE):
                diff_bits = (
                    values[left_start:, None][:_LEAF_SIZE]
                    ^ values[right_start:][:_LEAF_SIZE]
                )
                left, right = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
                _union_pairs(
                    parents, leaf[left_start + left], leaf[right_start + right]
                )
    roots = _find_roots(parents, indices)
    is_non_root = roots != indices
    return pa.table({"a": points[roots[is_non_root]], "b": points[is_non_root]})


def _iter_leaves(
    points: np.ndarray, metrics: list[_HammingMetric]
) -> Iterator[np.ndarray]:
    """Yield overlapping leaves as index arrays. Any pair matching on all metrics shares a leaf."""
    stack = [np.arange(len(points))]
    rng = np.random.default_rng(0)
    while stack:
        members = stack.pop()
        child_masks = (
            _split_node(points[members], metrics, rng)
            if len(members) > _LEAF_SIZE
            else []
        )
        stack += [members[mask] for mask in child_masks]
        if not child_masks:
            yield members


def _split_node(
    points: np.ndarray, metrics: list[_HammingMetric], rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the inner and outer child masks, or [] if no sampled vantage point splits well."""
    for metric in metrics:
        for vantage_point in rng.choice(points, _VANTAGE_POINT_TRIALS):
            distances = np.bitwise_count(
                (points ^ vantage_point) & np.uint64(metric.mask)
            )
            cdf = np.cumsum(np.bincount(distances, minlength=65 + metric.reach)) / len(
                points
            )
            cost_ratios = cdf[metric.reach :] ** 2 + (1 - cdf[:65]) ** 2
            radius = cost_ratios.argmin()
            if cost_ratios[radius] <= _MAX_SPLIT_COST_RATIO:
                return [distances <= radius + metric.reach, distances > radius]
    return []


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest."""
    while (unmerged := left != right).any():
        left = _find_roots(parents, left[unmerged])
        right = _find_roots(parents, right[unmerged])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    while ((ancestors := parents[members]) != parents[ancestors]).any():
        parents[members] = parents[ancestors]
    return ancestors
