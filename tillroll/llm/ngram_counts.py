"""Corpus-wide n-gram counts, looked up for every token position in the corpus.

The full n-gram table is about as large as the corpus, so it is too expensive to broadcast or to
join row by row. Instead, the corpus is stored as blocks of a few million tokens. Each block counts
its own n-grams and range-partitions them into shards by 64-bit hash. Each shard sums the partial
counts and responds to every block with the totals, in request order.

Pre-aggregating before the shuffle prevents skew: even the most frequent n-gram reaches its shard
only once per block. Requests hold sorted, delta-encoded and compressed hashes; responses omit them.
"""

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Words,
    lengths_to_offsets,
    pack_columns,
    iter_text_slices,
    unpack_columns,
)
from tillroll.llm.files import create_file, open_file
from tillroll.llm.hashing import splitmix64
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import qualify_path, materialize, new_scratch_path

# Document roles: lookup only, the larger (retained) training split, or the smaller (held-out) one.
UNSEEN, RETAINED, DELETED = range(3)

BLOCK_BYTES = 2**24
# One n-gram uses about as much memory in a shard as this many bytes of text use in a block.
_BYTES_PER_NGRAM = 4
_START_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class TokenBlock:
    """Documents encoded as token ids into the block's `vocabulary`. Token 0 ends each document."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    roles: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    vocabulary: np.ndarray

    def token_roles(self) -> np.ndarray:
        return np.repeat(self.roles, self.lengths)

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each token, for n = 1..order. Only unigram hashes are odd."""
        words = self.vocabulary.tobytes().split(b" ")
        hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[self.tokens]
            | 1
        ]
        for _ in range(1, order):
            context = np.roll(hashes[-1], 1)
            context[lengths_to_offsets(self.lengths)[:-1]] = _START_TOKEN_HASH + len(
                hashes
            )
            hashes.append((splitmix64(context) ^ hashes[0]) & ~np.uint64(1))
        return hashes


@dataclass(frozen=True)
class CountedCorpus:
    """Training set totals, and `blocks` listing each block file (`path`) and counts file (`answers`)."""

    blocks: DataFrame
    order: int
    vocabulary_size: int
    tokens: int
    documents: int
    retained_tokens: int
    retained_documents: int


def count_ngrams(
    docs: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count n-grams up to `order` in `docs` (`doc_id`, `text`, `role`), using scratch storage.

    A task uses about 20 times `block_bytes` of memory; the setting does not affect the counts.
    Increase it for larger corpora, since every block writes to every shard.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, new_scratch_path(spark))
    num_partitions = get_shuffle_partitions(spark)
    stat_cols = [
        "all_tokens",
        "tokens",
        "documents",
        "retained_tokens",
        "retained_documents",
    ]
    schema = ", ".join(["path string", *(f"{name} long" for name in stat_cols)])
    # Materialize the manifest so retries are deterministic and failed tasks' files are never read.
    blocks = materialize(
        docs.mapInArrow(partial(_write_blocks, folder, block_bytes), schema)
    )
    all_tokens, *totals = blocks.agg(*map(F.sum, stat_cols)).fillna(0).first()
    shard_count = max(1, math.ceil(all_tokens * order * _BYTES_PER_NGRAM / block_bytes))

    def write_responses(answers: pa.Table) -> pa.Table:
        packets = answers.sort_by("shard")["packet"].to_pylist()
        path = _save_arrays(
            folder, [np.frombuffer(packet, np.uint8) for packet in packets]
        )
        vocab_counts = [pc.sum(answers["words"]).as_py()]
        return pa.table(
            {"path": answers["path"][:1], "answers": [path], "words": vocab_counts}
        )

    counted_blocks = materialize(
        blocks.select("path")
        .repartition(num_partitions)
        .mapInArrow(
            partial(_emit_count_requests, order, shard_count),
            "shard long, path string, packet binary",
        )
        .groupBy("shard")
        .applyInArrow(
            _aggregate_count_requests,
            "shard long, path string, packet binary, words long",
        )
        .groupBy("path")
        .applyInArrow(write_responses, "path string, answers string, words long")
    )
    vocabulary_size = counted_blocks.agg(F.sum("words")).first()[0] or 0
    return CountedCorpus(
        counted_blocks.drop("words").repartition(num_partitions),
        order,
        vocabulary_size,
        *totals,
    )


def load_training_counts(
    path: str, answers: str, order: int
) -> tuple[TokenBlock, list[np.ndarray]]:
    """Load a block and the training set count of the n-gram at each token, for n = 1..order."""
    block = TokenBlock(*_load_arrays(path))
    ngrams = block.ngrams(order)
    keys = _distinct_keys(ngrams)
    totals = _load_totals(answers, 0)
    return block, [_lookup_counts(hashes, keys, totals) for hashes in ngrams]


def load_held_out_counts(
    path: str, answers: str, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Load the lengths of a block's DELETED documents and their n-gram counts in the RETAINED split."""
    block = TokenBlock(*_load_arrays(path))
    ngrams = block.ngrams(order)
    is_held_out = block.token_roles() == DELETED
    keys = _distinct_keys(ngrams)
    totals = _load_totals(answers, 1)
    counts = [_lookup_counts(hashes[is_held_out], keys, totals) for hashes in ngrams]
    return block.lengths[block.roles == DELETED], counts


def _write_blocks(
    folder: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _rebatch(batches, block_bytes):
        block = _tokenize(docs)
        is_training = block.roles != UNSEEN
        is_retained = block.roles == RETAINED
        block_stats = {
            "path": _save_arrays(folder, list(vars(block).values())),
            "all_tokens": len(block.tokens),
            "tokens": block.lengths[is_training].sum(),
            "documents": is_training.sum(),
            "retained_tokens": block.lengths[is_retained].sum(),
            "retained_documents": is_retained.sum(),
        }
        yield pa.RecordBatch.from_pylist([block_stats])


def _rebatch(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max(1, block_bytes // 16)):
            buffer.append(batch[row_slice])
            if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _tokenize(docs: pa.RecordBatch) -> TokenBlock:
    words = Words.of(pc.ascii_lower(docs["text"]))
    encoded = words.values().dictionary_encode()
    doc_offsets = words.firsts()
    word_indices = encoded.indices.to_numpy()
    # Assign token ids by descending frequency, then alphabetically, which compresses best.
    word_counts = pa.table(
        {"count": np.bincount(word_indices), "word": encoded.dictionary}
    )
    sort_indices = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    )
    token_ids = np.argsort(sort_indices.to_numpy()).astype(np.int32) + 1
    vocabulary = b" ".join([b"", *encoded.dictionary.take(sort_indices).to_pylist()])
    return TokenBlock(
        doc_ids=docs["doc_id"].fill_null(0).to_numpy(),
        lacks_id=docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
        roles=docs["role"].to_numpy().astype(np.int8),
        lengths=np.diff(doc_offsets) + 1,
        tokens=np.insert(token_ids[word_indices], doc_offsets[1:], 0),
        vocabulary=np.frombuffer(vocabulary, np.uint8),
    )


def _emit_count_requests(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one request per block and shard: n-gram hashes with their RETAINED and DELETED counts."""
    shard_bounds = np.arange(shard_count, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // shard_count
    )
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        keys, counts = _count_block_ngrams(TokenBlock(*_load_arrays(path)), order)
        offsets = np.append(np.searchsorted(keys, shard_bounds), len(keys))
        shards = np.flatnonzero(np.diff(offsets))
        packets = [
            pack_columns(
                [np.diff(keys[key_slice], prepend=np.uint64(0)), *counts[:, key_slice]]
            )
            for key_slice in map(slice, offsets[shards], offsets[shards + 1])
        ]
        yield pa.record_batch(
            {"shard": shards, "path": [path] * len(shards), "packet": packets}
        )


def _count_block_ngrams(block: TokenBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = block.ngrams(order)
    roles = block.token_roles()
    keys = _distinct_keys(ngrams)
    counts = np.zeros((2, len(keys)), np.uint32)
    for role_counts, role in zip(counts, (RETAINED, DELETED)):
        for hashes in ngrams:
            unique_hashes, frequencies = np.unique(
                hashes[roles == role], return_counts=True
            )
            role_counts[np.searchsorted(keys, unique_hashes)] = frequencies
    return keys, counts


def _aggregate_count_requests(asked: pa.Table) -> pa.Table:
    """Sum a shard's requests and return each block's training counts and, where needed, retained counts."""
    requests = [unpack_columns(packet.as_buffer(), 3) for packet in asked["packet"]]
    offsets = lengths_to_offsets(np.array([request.shape[1] for request in requests]))
    keys = np.concatenate([np.cumsum(request[0]) for request in requests])
    retained_counts, held_out_counts = np.hstack(
        [request[1:].astype(np.uint32) for request in requests]
    )
    del requests
    codes, keys = pd.factorize(keys)
    retained_totals = np.bincount(codes, retained_counts)
    training_totals = retained_totals + np.bincount(codes, held_out_counts)
    packets = [
        pack_columns(
            [
                training_totals[codes[rows]],
                retained_totals[codes[rows]] * (held_out_counts[rows] > 0),
            ]
        )
        for rows in map(slice, offsets, offsets[1:])
    ]
    # Report the shard's vocabulary size on its first response only, so it is counted once.
    vocab_counts = np.zeros(len(packets), np.int64)
    vocab_counts[0] = np.count_nonzero(training_totals[keys & 1 == 1])
    return pa.table(
        {
            "shard": asked["shard"],
            "path": asked["path"],
            "packet": packets,
            "words": vocab_counts,
        }
    )


def _distinct_keys(ngrams: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate(ngrams)
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _load_totals(answers: str, column_index: int) -> np.ndarray:
    return np.concatenate(
        [
            unpack_columns(packet, 2)[column_index].astype(float)
            for packet in _load_arrays(answers)
        ]
    )


def _lookup_counts(
    hashes: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    # Search in roughly ascending order for better cache locality.
    sort_indices = np.argsort((hashes >> 48).astype(np.uint16), kind="stable")
    counts = np.empty(len(hashes))
    counts[sort_indices] = totals[np.searchsorted(keys, hashes[sort_indices])]
    return counts


def _save_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Write arrays to a new file, byte-shuffled for better compression, and return its path."""
    buffer = io.BytesIO()
    dtypes = np.array([array.dtype.str for array in arrays])
    byte_planes = [
        array.view(np.uint8).reshape(-1, array.itemsize).T.copy() for array in arrays
    ]
    np.savez(buffer, dtypes, *byte_planes)
    path = f"{folder}/{uuid.uuid4().hex}"
    with create_file(path) as sink:
        sink.write(zstandard.compress(buffer.getbuffer(), 1))
    return path


def _load_arrays(path: str) -> list[np.ndarray]:
    with open_file(path) as source:
        dtypes, *byte_planes = np.load(
            io.BytesIO(zstandard.decompress(source.read()))
        ).values()
    return [
        plane.T.copy().reshape(-1).view(dtype)
        for dtype, plane in zip(dtypes, byte_planes)
    ]
