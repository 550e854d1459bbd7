"""Connected components and PageRank for undirected graphs represented as edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import Sized, measured, sized
from tillroll.sources.folders import materialize

# Iterations chained into one query plan before scores are materialized and checked for convergence.
_ITERATIONS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component` and the component's `size`.

    A component is identified by its smallest node. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the neighbour with the lowest hash. The graph shrinks by a
    constant factor per iteration regardless of topology, so even a long chain takes O(log n) iterations.
    """
    edges = materialize(edges.toDF("a", "b"))
    contractions = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            measured(_find_min_neighbours(edges, seed=len(contractions)))
        )
        for endpoint in "ab":
            edges = lookup_join(
                edges, contractions[-1].named(endpoint, f"new_{endpoint}"), [endpoint]
            )
        endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
            "new_a", "new_b"
        ).alias("b")
        edges = materialize(edges.select(*endpoints).filter("a <> b").distinct())
    labels = contractions.pop()
    for contraction in reversed(contractions):
        relabelled = lookup_join(
            contraction.rows, labels.named("label", "final"), ["label"]
        )
        labels = measured(
            relabelled.select("node", F.coalesce("final", "label").alias("label"))
        )
    components = labels.rows.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels.rows, components, ["label"]).drop("label")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each node's `degree`, `strength` (total weight) and `score` from (a, b, weight) edges.

    Iteration stops once no score changes by more than `tolerance` times the teleport term, which
    guarantees that every score has a relative error of at most `tolerance`.
    """
    directed_edges = _symmetrize_edges(materialize(edges.toDF("a", "b", "weight")))
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    teleport = (1 - damping) / node_count
    transition_weight = F.col("weight") / F.col("strength") * damping
    # A zero-weight self-loop carries each node's previous score through the aggregation.
    transitions = materialize(
        lookup_join(directed_edges, nodes, ["node"])
        .select("node", "neighbour", transition_weight.alias("share"))
        .union(nodes.select("node", "node", F.lit(0.0)))
    )
    score = teleport + F.sum(F.col("score") * F.col("share"))
    previous_score = F.max(F.when(F.col("node") == F.col("neighbour"), F.col("score")))
    update_exprs = [score.alias("score"), F.abs(score - previous_score).alias("change")]
    # Without teleportation, scores are proportional to strength, so that is a good initial estimate.
    initial_score = teleport + damping * F.col("strength") / total_strength
    scores = nodes.select("node", initial_score.alias("score"))
    # `scores` is smaller than `nodes`, so one size check decides whether it can be broadcast.
    fits_broadcast = sized(nodes).fits_broadcast
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = lookup_join(
                transitions, Sized(scores, fits_broadcast), ["node"], "inner"
            )
            scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(
                *update_exprs
            )
        scores = materialize(scores)
        if scores.filter(F.col("change") > tolerance * teleport).isEmpty():
            return nodes.join(scores.drop("change"), "node")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select("*", F.inline(F.array(*directions))).drop("a", "b")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("node", "neighbour")
    ]
    min_hash_label = F.min(F.least(*candidates))["label"].alias("label")
    return _symmetrize_edges(edges).groupBy("node").agg(min_hash_label)
