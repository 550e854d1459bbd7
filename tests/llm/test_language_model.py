"""Tests for deleted interpolation against a reference implementation and on held-out text."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.batches import pack_columns, unpack_columns
from tillroll.llm.language_model import fit_bucket_weights, score_documents


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None]):
        ngrams = [
            trigram[2 - level :]
            for t in texts
            for trigram in extract_trigrams(t)
            for level in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)

    def estimate(self, trigram: tuple, level: int) -> tuple[int, float]:
        context_count = self.contexts[trigram[2 - level : 2]]
        return context_count.bit_length(), self.grams[trigram[2 - level :]] / max(
            context_count, 1
        )

    def probability(self, trigram: tuple, weights: list, vocab_size: int) -> float:
        prob = 1 / (vocab_size + 1)
        for level, bucket_weights in enumerate(weights):
            bucket, estimate = self.estimate(trigram, level)
            prob = (
                bucket_weights[bucket] * estimate + (1 - bucket_weights[bucket]) * prob
            )
        return prob


def reference_weights(texts: list[str | None], vocab_size: int) -> list[list[float]]:
    held_out_texts = [
        text for text in texts if zlib.crc32((text or "").encode()) % 1000 >= 900
    ]
    model = ReferenceNgramModel([text for text in texts if text not in held_out_texts])
    weights = []
    for level in range(3):
        probs_by_bucket = defaultdict(list)
        for trigram in (
            trigram for text in held_out_texts for trigram in extract_trigrams(text)
        ):
            bucket, estimate = model.estimate(trigram, level)
            probs_by_bucket[bucket].append(
                (estimate, model.probability(trigram, weights, vocab_size))
            )
        bucket_weights = [0.0]
        for bucket in range(1, 64):
            weight = (
                0.5 if probs_by_bucket[bucket] or bucket == 1 else bucket_weights[-1]
            )
            higher_order, lower_order = np.reshape(probs_by_bucket[bucket], (-1, 2)).T
            for _ in range(2000 if probs_by_bucket[bucket] else 0):
                posterior = (
                    weight
                    * higher_order
                    / (weight * higher_order + (1 - weight) * lower_order)
                )
                weight = (posterior.sum() + 1) / (len(posterior) + 2)
            bucket_weights.append(weight)
        weights.append(bucket_weights)
    return weights


def markov_text(seed: int) -> str:
    """Generate text in which each word is usually determined by the previous two."""
    rng, word_ids = Random(seed), [0, 1]
    for _ in range(rng.randrange(80)):
        next_id = (word_ids[-1] * 3 + word_ids[-2]) % 23
        word_ids.append(next_id if rng.random() < 0.8 else rng.randrange(60))
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids)


@pytest.mark.parametrize("block_bytes", [2**12, 2**24])
def test_scores_match_reference_at_any_block_size(spark, block_bytes):
    rows = [(n, markov_text(n)) for n in range(300)] + EDGE_CASE_ROWS
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 7]
    model = ReferenceNgramModel(train_texts)
    total_tokens = model.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in model.grams)
    weights = reference_weights(train_texts, vocab_size)
    expected = []
    for doc_id, text in rows:
        unigram_counts = [
            model.grams[trigram[2:]] for trigram in extract_trigrams(text)
        ]
        base_score = math.fsum(
            math.log10((n + 0.1) / (total_tokens + 0.1 * (vocab_size + 1)))
            for n in unigram_counts
        )
        score = sum(
            math.log10(model.probability(t, weights, vocab_size))
            for t in extract_trigrams(text)
        )
        held_out = doc_id is not None and doc_id % 7 == 0
        expected.append(
            (
                doc_id,
                held_out,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    docs = with_conflicting_columns(documents(spark, rows))
    result = collect_rows(
        score_documents(docs, F.col("doc_id") % 7 == 0, block_bytes=block_bytes)
    )
    assert_same_rows([row[:-1] for row in result], [row[:-1] for row in expected])
    scores = [
        sorted(row[-1] for row in scored_rows) for scored_rows in (result, expected)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_higher_order_improves_held_out_score(spark):
    docs = documents(spark, [(n, markov_text(n)) for n in range(600)])

    def compute_held_out_score(order: int) -> float:
        scores = score_documents(docs, F.col("doc_id") < 60, order)
        return scores.filter("held_out").agg(F.sum("score")).first()[0]

    assert compute_held_out_score(3) > 0.7 * compute_held_out_score(1)


def test_expectation_maximisation_recovers_known_mixture():
    higher_order = np.array([0.9, 0.1, 0.0])
    lower_order = np.array([0.2, 0.3, 0.5])
    weights = fit_bucket_weights(
        np.array([3, 3, 3]),
        higher_order / lower_order,
        1e7 * (0.3 * higher_order + 0.7 * lower_order),
    )
    assert weights[[0, 3, 4, 64]] == pytest.approx([0, 0.3, 0.3, 0.3], abs=1e-5)


def test_pack_columns_round_trips_full_uint64_range():
    columns = np.array([[0, 1, 2**64 - 1], [2**40, 255, 256]], np.uint64)
    assert (unpack_columns(pack_columns(columns), 2) == columns).all()


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_documents(documents(spark, [(1, "a b")]), F.lit(True))
    assert collect_rows(untrained_scores) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert collect_rows(score_documents(documents(spark, []), F.lit(False))) == []


def test_query_beats_baseline_on_held_out_documents(spark):
    held_out = queries.language_model_scores(spark, sample_data_dir("sf0.01")).filter(
        "held_out"
    )
    expected_ids = [n for n in range(1000) if zlib.crc32(str(n).encode()) % 10 == 0]
    assert_same_rows(held_out.select("doc_id"), zip(expected_ids))
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
