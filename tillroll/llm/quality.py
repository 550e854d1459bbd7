"""Repetition-based quality filters for text.

Word n-grams of several sizes are compared by rolling hash, and the fraction of characters in
duplicate n-grams and lines is checked against thresholds (Rae et al., 2021, table A1). Each text is
evaluated independently, so there is no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillroll.llm.batches import Words, to_binary_array, apply_text_kernel, segment_sums
from tillroll.llm.hashing import splitmix64

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BASE_WINDOW = 3
_ROLLING_HASH_MULTIPLIER = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. A value equal to its threshold passes."""

    min_words: int = 50
    # Maximum fraction of words in 3-grams that occur more than once.
    max_repeat_words: float = 0.5
    # Maximum fraction of word characters in lines that duplicate an earlier line.
    max_line_coverage: float = 0.2
    # Maximum fraction of word characters in n-grams that duplicate an earlier n-gram, keyed by n.
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    # Number of duplicate characters always allowed, so a short text can repeat its heading.
    free_chars: int = 100


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for each text and the result of applying `rules`.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in repeated 3-grams, including the first occurrence.
    - `line_coverage`, `ngram_coverage_<n>`: the duplicate fractions defined in `QualityRules`.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `reason`: the first failed rule, or null; `kept`: whether all rules passed.

    Null and empty texts score 0 on every metric, so they fail the minimum word count. Long texts are
    not truncated. Rows are evaluated independently of their ids, and empty input gives empty output.
    """
    metrics = _quality_column(rules)
    return docs.withColumns(
        {name: metrics[name] for name in _output_column_types(rules)}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, without adding any columns."""
    return docs.where(_quality_column(rules)["kept"])


def _output_column_types(rules: QualityRules) -> dict[str, str]:
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    coverage_cols = [
        "line_coverage",
        *(f"ngram_coverage_{n}" for n in sorted(rules.max_ngram_coverage)),
    ]
    status_types = {"base_failed": "boolean", "kept": "boolean", "reason": "string"}
    return (
        dict.fromkeys(count_cols, "long")
        | status_types
        | dict.fromkeys(coverage_cols, "double")
    )


def _quality_column(rules: QualityRules) -> Column:
    result_type = ", ".join(
        f"{name} {dtype}" for name, dtype in _output_column_types(rules).items()
    )
    return apply_text_kernel(partial(_assess_texts, rules), result_type)


def _assess_texts(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    metrics = _compute_metrics(texts, set(rules.max_ngram_coverage))
    exempt_fraction = rules.free_chars / np.maximum(metrics["word_chars"], 1)
    violations = {
        "too_few_words": metrics["n_words"] < rules.min_words,
        "repeated_words": metrics["n_repeat_words"]
        > rules.max_repeat_words * metrics["n_words"],
        "repeated_lines": metrics["line_coverage"]
        > exempt_fraction.clip(rules.max_line_coverage),
    }
    for n, threshold in sorted(rules.max_ngram_coverage.items()):
        violations[f"repeated_{n}grams"] = metrics[
            f"ngram_coverage_{n}"
        ] > exempt_fraction.clip(threshold)
    reason = np.select(list(violations.values()), list(violations), "")
    metrics["base_failed"] = violations["too_few_words"] | violations["repeated_words"]
    metrics["kept"] = reason == ""
    metrics["reason"] = pa.array(reason, pa.string(), mask=metrics["kept"])
    names = list(_output_column_types(rules))
    return pa.StructArray.from_arrays([metrics[name] for name in names], names)


def _compute_metrics(texts: pa.Array, ngram_sizes: set[int]) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    doc_offsets = words.firsts()
    word_lengths = _count_code_points(words)
    word_chars = segment_sums(word_lengths, doc_offsets)
    symbol_positions = np.flatnonzero(_SYMBOL_MASK.take(words.data))
    n_dup_lines, dup_line_chars = _count_duplicate_lines(words, word_lengths)
    metrics = {
        "n_words": np.diff(doc_offsets),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": n_dup_lines,
        "line_coverage": dup_line_chars / np.maximum(word_chars, 1),
    }
    for n, starts, is_repeat in _find_duplicate_ngrams(
        words, max({_BASE_WINDOW, *ngram_sizes})
    ):
        if n == _BASE_WINDOW:
            metrics["n_repeat_words"] = segment_sums(
                _coverage_mask(starts, n, len(word_lengths)), doc_offsets
            )
        if n in ngram_sizes:
            dup_chars = segment_sums(
                word_lengths * _coverage_mask(starts[is_repeat], n, len(word_lengths)),
                doc_offsets,
            )
            metrics[f"ngram_coverage_{n}"] = dup_chars / np.maximum(word_chars, 1)
    return metrics


def _count_code_points(words: Words) -> np.ndarray:
    """Count the code points in each word: its byte length minus its UTF-8 continuation bytes."""
    word_indices = np.searchsorted(
        words.ends, np.flatnonzero(words.data & 0xC0 == 0x80), "right"
    )
    return (
        words.ends - words.starts - np.bincount(word_indices, minlength=len(words.ends))
    )


def _count_duplicate_lines(
    words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that repeat an earlier line and their word characters."""
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == 10) + 1])
    doc_offsets = np.searchsorted(line_offsets, words.text_offsets)
    line_chars = segment_sums(word_lengths, np.searchsorted(words.starts, line_offsets))
    line_codes = _factorize_per_text(
        to_binary_array(words.data, line_offsets), doc_offsets
    )
    is_repeat = pd.Index(line_codes).duplicated() & (line_chars > 0)
    return segment_sums(is_repeat, doc_offsets), segment_sums(
        line_chars * is_repeat, doc_offsets
    )


def _find_duplicate_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For n = 1..max_n, yield n, the duplicate n-grams' start positions, and a non-first-occurrence mask.

    Each n-gram's rolling hash extends the hash of its (n - 1)-word prefix. That prefix must also be
    duplicated, so each pass checks only the previous pass's duplicates. In normal prose, this
    quickly prunes all candidates.
    """
    doc_offsets = words.firsts()
    word_hashes = splitmix64(_factorize_per_text(words.values(), doc_offsets))
    text_ends = np.repeat(doc_offsets[1:], np.diff(doc_offsets))
    starts = np.arange(len(word_hashes))
    hashes = np.zeros_like(word_hashes)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * _ROLLING_HASH_MULTIPLIER + word_hashes[starts + n - 1]
        )
        # pd.factorize assigns increasing codes in order of first appearance.
        codes = pd.factorize(hashes)[0]
        is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        has_duplicates = np.bincount(codes)[codes] > 1
        starts = starts[has_duplicates]
        hashes = hashes[has_duplicates]
        yield n, starts, is_repeat[has_duplicates]


def _factorize_per_text(values: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Encode values as integers that match only for equal values within the same text."""
    doc_indices = np.repeat(np.arange(len(doc_offsets) - 1), np.diff(doc_offsets))
    return (doc_indices << 32) | values.dictionary_encode().indices.to_numpy()


def _coverage_mask(starts: np.ndarray, n: int, word_count: int) -> np.ndarray:
    covered = np.zeros(word_count, bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered
