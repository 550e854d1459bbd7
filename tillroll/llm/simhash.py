"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import as_bytes, apply_text_kernel
from tillroll.llm.corpus import deduplicate_rows, row_key
from tillroll.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import measured
from tillroll.sources.folders import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's smallest id).

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    `max_distance`. The search is exact. Fingerprints are deduplicated first, so exact duplicates are
    cheap in any number. `shard_size` bounds the work per task and does not affect the result.

    Texts are split on ASCII whitespace with A-Z lowercased, and are never truncated. A text with
    fewer than `shingle_words` words is a single shingle. Null and blank texts have fingerprint 0,
    so they form one group. Duplicate rows and null ids are kept; `component_id` is null only if
    every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance, shard_size)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return lookup_join(members, measured(component_ids), ["group"]).select(
        "key.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    members = _assign_groups(docs, shingle_words, max_distance, shard_size)
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    keys_to_keep = members.groupBy("group").agg(F.min(sort_key)["key"].alias("key"))
    # Use a sort-merge join: both sides scale with the corpus, and the documents are already sorted by key.
    return (
        deduplicate_rows(docs).join(keys_to_keep.hint("merge"), "key").select("row.*")
    )


def simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text`: the bits set in more than half of its shingles' XXH64 hashes."""
    return apply_text_kernel(partial(_compute_fingerprints, shingle_words), "long")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the `key`, `fingerprint` and `group` of every row."""
    fingerprints = materialize(
        docs.select(row_key(docs), simhash(shingle_words).alias("fingerprint"))
    )
    edges = find_spanning_edges(
        fingerprints.select("fingerprint"), max_distance, shard_size
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    group = F.coalesce("component", "fingerprint").alias("group")
    return lookup_join(fingerprints, measured(components), ["fingerprint"]).select(
        "key", "fingerprint", group
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = [_majority_bits(text, shingle_words) for text in as_bytes(texts).to_pylist()]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.int32)
        )
    return 2 * bit_counts > len(hashes)
