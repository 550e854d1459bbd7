"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek, Mercer, 1980).

A token's probability interpolates the maximum-likelihood estimate of its n-gram with its
probability under the next lower-order model, down to a uniform distribution:

    P_n(w | h) = weight * c(h w) / c(h) + (1 - weight) * P_n-1(w | h)

Contexts of the same length share a bucket, and therefore a weight, if their counts have the same
bit length. To fit the weights, part of the training set (the deleted split) is predicted from the
counts of the rest (the retained split). Expectation-maximisation then finds the maximum-likelihood
weights, starting from the lowest order. Scoring uses the counts of the full training set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import lengths_to_offsets, pack_columns, unpack_columns
from tillroll.llm.ngram_counts import (
    BLOCK_BYTES,
    DELETED,
    RETAINED,
    UNSEEN,
    CountedCorpus,
    count_ngrams,
    load_held_out_counts,
    load_training_counts,
)
from tillroll.sources.folders import materialize, materialize_with_cleanup

_NUM_BUCKETS = 65
_BASE_PSEUDOCOUNT = 0.1
# Held-out tokens are binned by likelihood ratio at about 2% resolution, so the table used to fit
# the weights stays bounded as the corpus grows.
_BINS_PER_OCTAVE, _OCTAVES = 32, 64
_MAX_STEPS, _TOLERANCE = 2000, 1e-10
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class _Mixture:
    """Corpus totals and per-bucket interpolation weights for the orders fitted so far."""

    vocabulary_size: int
    tokens: int
    documents: int
    weights: Sequence[np.ndarray] = ()

    def estimates(
        self, level: int, counts: Sequence[np.ndarray], doc_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and maximum-likelihood estimate for context length `level`."""
        if level == 0:
            return np.full(len(counts[0]), int(self.tokens > 0)), counts[0] / max(
                self.tokens, 1
            )
        # A context is always followed by a token, so its count equals that of the same n-gram.
        context_counts = np.roll(counts[level - 1], 1)
        context_counts[doc_starts] = self.documents
        return np.frexp(context_counts)[1], counts[level] / np.maximum(
            context_counts, 1
        )

    def probabilities(
        self, counts: Sequence[np.ndarray], doc_starts: np.ndarray
    ) -> np.ndarray:
        interpolated = np.full(len(counts[0]), 1 / (self.vocabulary_size + 1))
        for level, weights in enumerate(self.weights):
            buckets, estimates = self.estimates(level, counts, doc_starts)
            interpolated += weights[buckets] * (estimates - interpolated)
        return interpolated


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where `held_out` is not true, and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), the model's
    `train_tokens`, and two log10 probabilities: `base_score` from an add-0.1 unigram model, and
    `score`. The deleted split is chosen by text hash, so duplicates cannot leak across splits.

    A null or blank text consists of just the end token, and texts are never truncated. Duplicate
    rows and rows with a null id are counted and scored normally. With no training data, every
    token is out of vocabulary and both scores are 0. Other columns are ignored, and empty input
    gives an empty result. N-grams are identified by a 63-bit hash.
    """
    if order < 1 or not 0 < deleted_share < 1:
        raise ValueError("order must be positive, and deleted_share between 0 and 1")
    is_deleted = F.crc32(F.coalesce("text", F.lit(""))) % 1000 >= 1000 * (
        1 - deleted_share
    )
    role = F.when(held_out, UNSEEN).when(is_deleted, DELETED).otherwise(RETAINED)
    docs_with_role = docs.select(
        F.col("doc_id").cast("long"), "text", role.alias("role")
    )

    def compute_scores() -> DataFrame:
        corpus = count_ngrams(docs_with_role, order, block_bytes)
        weights = fit_interpolation_weights(corpus)
        mixture = _Mixture(
            corpus.vocabulary_size, corpus.tokens, corpus.documents, weights
        )
        return corpus.blocks.mapInArrow(
            partial(_score_batches, mixture), _SCORES_SCHEMA
        )

    return materialize_with_cleanup(docs.sparkSession, compute_scores)


def fit_interpolation_weights(corpus: CountedCorpus) -> Sequence[np.ndarray]:
    """Fit a weight per context-count bucket for each n-gram order, starting with unigrams."""
    order = corpus.order
    held_out = materialize(
        corpus.blocks.mapInArrow(
            partial(_compute_held_out_counts, order), "packet binary"
        )
    )
    mixture = _Mixture(
        corpus.vocabulary_size, corpus.retained_tokens, corpus.retained_documents
    )
    for _ in range(order):
        histogram = (
            held_out.mapInArrow(
                partial(_build_ratio_histograms, mixture, order),
                "bucket long, bin long, n long, total double",
            )
            .groupBy("bucket", "bin")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("ratio"))
            .toArrow()
            .sort_by([("bucket", "ascending"), ("bin", "ascending")])
        )
        weights = fit_bucket_weights(
            *(histogram[name].to_numpy() for name in ("bucket", "ratio", "n"))
        )
        mixture = replace(mixture, weights=[*mixture.weights, weights])
    return mixture.weights


def fit_bucket_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM from higher-order to lower-order likelihood ratios.

    Add-one smoothing keeps fitted weights strictly between 0 and 1. Bucket 0 (unseen contexts) has
    weight 0, and an empty bucket inherits the weight of the previous bucket.
    """
    bucket_sizes = np.bincount(buckets, counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_MAX_STEPS):
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets, counts * weighted / (weighted + 1 - weights[buckets]), _NUM_BUCKETS
        )
        weights, prev_weights = (expected_counts + 1) / (bucket_sizes + 2), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    weights[0] = 0
    for bucket in np.flatnonzero(bucket_sizes[2:] == 0) + 2:
        weights[bucket] = weights[bucket - 1]
    return weights


def _compute_held_out_counts(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per block, each deleted token's document-start flag and retained-split counts."""
    for block_ref in (row for batch in batches for row in batch.to_pylist()):
        lengths, counts = load_held_out_counts(**block_ref, order=order)
        if len(lengths):
            is_doc_start = np.zeros(lengths.sum(), bool)
            is_doc_start[lengths_to_offsets(lengths)[:-1]] = True
            yield pa.record_batch({"packet": [pack_columns([is_doc_start, *counts])]})


def _build_ratio_histograms(
    mixture: _Mixture, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield histograms of the ratio of the next order's estimate to the current mixture's."""
    bins_per_bucket = 2 * _OCTAVES * _BINS_PER_OCTAVE + 1
    for packet in (packet for batch in batches for packet in batch["packet"]):
        is_doc_start, *counts = unpack_columns(packet.as_buffer(), order + 1).astype(
            float
        )
        doc_starts = np.flatnonzero(is_doc_start)
        buckets, estimates = mixture.estimates(len(mixture.weights), counts, doc_starts)
        ratios = estimates / mixture.probabilities(counts, doc_starts)
        octaves = np.log2(ratios.clip(2.0**-_OCTAVES, 2.0**_OCTAVES)) + _OCTAVES
        bin_ids = buckets * bins_per_bucket + (octaves * _BINS_PER_OCTAVE).astype(int)
        bin_counts = np.bincount(bin_ids)
        ratio_sums = np.bincount(bin_ids, ratios)
        nonempty = np.flatnonzero(bin_counts)
        columns = [
            *np.divmod(nonempty, bins_per_bucket),
            bin_counts[nonempty],
            ratio_sums[nonempty],
        ]
        yield pa.record_batch(columns, ["bucket", "bin", "n", "total"])


def _score_batches(
    mixture: _Mixture, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_ref in (row for batch in batches for row in batch.to_pylist()):
        yield _score_block(mixture, **block_ref)


def _score_block(mixture: _Mixture, path: str, answers: str) -> pa.RecordBatch:
    block, counts = load_training_counts(path, answers, len(mixture.weights))
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    smoothed_total = mixture.tokens + _BASE_PSEUDOCOUNT * (mixture.vocabulary_size + 1)

    def sum_log_probs(probabilities: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log10(probabilities), doc_starts)

    return pa.record_batch(
        {
            "doc_id": pa.array(block.doc_ids, mask=block.lacks_id),
            "held_out": block.roles == UNSEEN,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), mixture.tokens),
            "base_score": sum_log_probs(
                (counts[0] + _BASE_PSEUDOCOUNT) / smoothed_total
            ),
            "score": sum_log_probs(mixture.probabilities(counts, doc_starts)),
        }
    )
