"""Mixing sources to target weights, with a multivariate-hypergeometric splitting tree.

Each source's documents, in seeded random order and repeated for additional epochs, form a stream
that is split into blocks with a fixed word count. The source's target sets an exact block quota.
The quotas of all sources are then recursively split across the output shards by hypergeometric
sampling, which matches the distribution of a uniform shuffle of all blocks. Each shard takes its
share of a source from a keyed permutation of the blocks, so blocks are sampled without replacement,
and then shuffles its documents locally.

Each split is seeded by its position in the tree, so shards compute their shares independently, and
reruns and task retries produce the same mix.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.corpus import deduplicate_rows, row_key
from tillroll.llm.hashing import permute, splitmix64
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.sizing import measure_size
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import materialize

Source = str | None

# Per-source totals are collected and weighted on the driver, so more sources raise an error.
MAX_SOURCES = 1_000_000
# numpy's hypergeometric sampler needs fewer than 10**9 blocks, so larger mixes use larger blocks.
_MAX_BLOCKS = 10**9 - 2 * MAX_SOURCES
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRecipe:
    """Sampling and sharding configuration for a mix."""

    # Unlisted sources have weight 0. The key None applies to documents with a null source.
    weights: Mapping[Source, float]
    # Total word count of the mix, as a multiple of the input word count.
    budget: float = 1.0
    # Maximum number of passes over a source. Any shortfall is redistributed to the other sources.
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.seed, *self.weights.values()) < 0:
            raise ValueError("Weights, budget and seed cannot be negative")
        if min(self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be positive"
            )


def mix_sources(
    docs: DataFrame, recipe: MixRecipe, shard_column: str | None = None
) -> DataFrame:
    """Return the sampled rows in training order, with the shard id in `shard_column` if given.

    Documents are never truncated, so a source may miss its target by up to half a document. Null
    and blank texts have no words and are never sampled. A null source is treated like any other
    source. Every row is a separate document, including duplicates and rows with a null id. The
    result is independent of input order and partitioning, and empty input gives an empty result.
    """
    _, samples = _plan_mix(docs, recipe)
    sampled_docs = samples.join(deduplicate_rows(docs).hint("merge"), "key")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    ordered = sampled_docs.repartitionById(num_partitions, "task").sortWithinPartitions(
        "shard", "order", "key"
    )
    row = (
        F.col("row").withField(shard_column, F.col("shard"))
        if shard_column
        else F.col("row")
    )
    return ordered.select(row.alias("row")).select("row.*")


def mix_report(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Report how `mix_sources` samples each row, without shuffling any text.

    Returns `doc_id`, `size` in words, the source's `source_size` and `target`, `taken` (words
    sampled, including repeats), `source`, and the `shards` that the document is assigned to.
    """
    documents, samples = _plan_mix(docs, recipe)
    join_keys = ["stream", "number"]
    doc_shards = samples.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array())
    sampled_words = (F.col("size") * F.size(shards)).alias("taken")
    return documents.join(doc_shards.hint("merge"), join_keys, "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        shards.alias("shards"),
    )


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct sources, sorted by code point with null last."""
    return list(_collect_source_totals(docs.groupBy("source").count()))


def compute_source_targets(
    sizes: Mapping[Source, int], recipe: MixRecipe
) -> dict[Source, float]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    weights = {
        name: Fraction(recipe.weights[name])
        for name in sizes
        if recipe.weights.get(name)
    }
    words_left = Fraction(recipe.budget) * sum(sizes.values())
    weight_left = sum(weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    # Process sources in the order they reach the cap, so a single pass is enough.
    for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
        share = words_left * weights[name] / weight_left
        target = min(share, Fraction(recipe.max_epochs) * sizes[name])
        targets[name] = float(target)
        words_left -= target
        weight_left -= weights[name]
    return targets


def compute_shard_quota(
    quotas: np.ndarray, shard: int, shard_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to `shard` itself."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shard_count
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shard_count - total * low // shard_count
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def _plan_mix(docs: DataFrame, recipe: MixRecipe) -> tuple[DataFrame, DataFrame]:
    """Return the documents, numbered within their source's `stream`, and one row per sample."""
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    word_counts = materialize(docs.select(row_key(docs), "source", size.alias("size")))
    sizes = _collect_source_totals(word_counts.groupBy("source").sum("size"))
    targets = list(compute_source_targets(sizes, recipe).values())
    streams = pa.table(
        {
            "source": pa.array(sizes, pa.string()),
            "stream": pa.array(range(len(sizes)), pa.int64()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(targets, pa.float64()),
        }
    )
    documents = materialize(
        with_running_totals(
            lookup_join(
                word_counts,
                measure_size(spark.createDataFrame(streams)),
                ["source"],
                null_safe=True,
            ),
            order=[F.xxhash64(F.lit(recipe.seed), "key"), "key"],
            terms={"number": F.lit(1), "end": F.col("size")},
            keys=["stream"],
        )
    )
    block_words = max(recipe.block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.ceil(np.array(targets) / block_words).astype(np.int64)
    samples = (
        _sample_to_targets(documents, math.ceil(recipe.max_epochs))
        .withColumn("block", F.floor(F.col("start") / block_words))
        .join(
            _assign_blocks_to_shards(spark, quotas, recipe).hint("merge"),
            ["stream", "block"],
        )
        .withColumn(
            "order", F.xxhash64(F.lit(recipe.seed), "stream", "number", "epoch")
        )
    )
    return documents, samples


def _sample_to_targets(documents: DataFrame, epochs: int) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `start` offset in the stream.

    Each stream is cut after the last document that fits within its target. The remaining document
    in that epoch whose size is closest to the gap is then appended, provided that this brings the
    total closer to the target.
    """
    start = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size")
    streams = documents.filter("size > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(epochs))))
    )
    streams = streams.withColumn("start", start)
    overflow = streams.filter("start + size > target AND epoch * source_size < target")
    gaps = overflow.filter("start < target").selectExpr(
        "stream", "start", "target - start AS gap"
    )
    columns = ["key", "number", "epoch", "start"]
    candidate = F.struct(
        F.expr("abs(size - gap) AS miss"), F.xxhash64("key").alias("lot"), *columns
    )
    best_fits = (
        lookup_join(overflow.drop("start"), measure_size(gaps), ["stream"], "inner")
        .filter("size < 2 * gap")
        .groupBy("stream")
        .agg(F.min(candidate).alias("best"))
        .select("stream", *[f"best.{name}" for name in columns])
    )
    return (
        streams.filter("start + size <= target")
        .select("stream", *columns)
        .union(best_fits)
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, recipe: MixRecipe
) -> DataFrame:
    """Assign every `block` of every `stream` to a `shard` and an output partition (`task`)."""
    shard_count = max(1, math.ceil(quotas.sum() / recipe.shard_blocks))
    num_partitions = min(shard_count, get_shuffle_partitions(spark))
    seed = recipe.seed

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_quota(quotas, shard, shard_count, seed)
            streams = np.repeat(np.arange(len(quotas)), counts)
            indices = (
                np.arange(len(streams))
                + (offsets - lengths_to_offsets(counts)[:-1])[streams]
            )
            blocks = permute(
                indices, quotas[streams], splitmix64(streams) + np.uint64(seed)
            )
            shards = np.full_like(blocks, shard)
            yield pa.record_batch({"stream": streams, "block": blocks, "shard": shards})

    assignments = spark.range(shard_count, numPartitions=num_partitions).mapInArrow(
        assign_blocks, "stream long, block long, shard long"
    )
    return assignments.withColumn(
        "task", F.floor(F.col("shard") * num_partitions / shard_count).cast("int")
    )


def _collect_source_totals(totals: DataFrame) -> dict[Source, int]:
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))
