"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored
transposed, with one bit per language in each slot, so ANDing an n-gram's slots gives all the
languages that contain it. A text's hits are counted per language and corrected for each filter's
false-positive rate, and the language with the highest count is predicted.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    apply_text_kernel,
    iter_text_slices,
)
from tillroll.llm.hashing import splitmix64
from tillroll.sources.folders import materialize, scratch_scope

UNDETERMINED = "und"
# Together with the slot count, this caps the model sent to each task: 128 MiB by default.
MAX_LANGUAGES = 512

_COUNT_SLICE_BYTES = 2**22
_ROLLING_HASH_MULTIPLIER = np.uint32(0x01000193)
_PROBE_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters. `slots` has one row of bytes per group of eight `languages`."""

    languages: Sequence[str]
    lengths: Sequence[int]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filters(
    docs: DataFrame,
    lengths: Sequence[int] = (2, 3, 4),
    min_share: float = 2e-6,
    min_relative_share: float = 0.25,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Train on the full `text` of every row with a non-null `lang`, including duplicate rows.

    In a large corpus, every language contains quotations from the others. An n-gram is therefore
    added to a language's filter only if its relative frequency is at least `min_share` (which also
    bounds the number of n-grams) and at least `min_relative_share` times its highest relative
    frequency in any language.
    """
    spark = docs.sparkSession
    labelled = docs.filter(F.isnotnull("lang")).select("lang", "text")
    ngrams = labelled.mapInArrow(
        partial(_count_ngrams, lengths), "lang string, gram long, n long"
    )

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        for probes in _probe_positions(
            group["gram"].to_numpy().astype(np.uint32), len(bits)
        ):
            bits[probes] = True
        return pa.table(
            {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    with scratch_scope(spark):
        counts = materialize(ngrams.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        if totals.count() > MAX_LANGUAGES:
            raise ValueError(f"`lang` has over {MAX_LANGUAGES} different values")
        max_share = F.max("share").over(Window.partitionBy("gram"))
        selected = (
            counts.join(F.broadcast(totals), "lang")
            .withColumn("share", F.col("n") / F.col("total"))
            .filter(F.col("share") >= min_share)
            .withColumn("highest", max_share)
            .filter(F.col("share") >= min_relative_share * F.col("highest"))
        )
        filters = (
            selected.groupBy("lang")
            .applyInArrow(build_filter, "lang string, bits binary")
            .collect()
        )
    return _build_bit_sliced_filters(dict(sorted(filters)), lengths, 2**slot_bits)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams found in that language.

    Only `text` is read, and it is never truncated. The prediction is `und` with score 0 if the
    text is null or has no letters, or if the model is empty. Ties are broken by language name.
    Rows are classified independently, and empty input gives an empty result.
    """
    prediction = apply_text_kernel(
        partial(_predict_languages, filters), "lang_pred string, score double"
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _build_bit_sliced_filters(
    filters: dict[str, bytes], lengths: Sequence[int], slot_count: int
) -> LanguageFilters:
    slots = np.zeros((-(-len(filters) // 8), slot_count), np.uint8)
    fp_rates = np.zeros(len(filters))
    for lang_index, packed in enumerate(filters.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots[lang_index // 8] |= bits << (7 - lang_index % 8)
        fp_rates[lang_index] = bits.mean() ** len(_PROBE_MULTIPLIERS)
    return LanguageFilters(list(filters), tuple(lengths), slots, fp_rates)


def _count_ngrams(
    lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in iter_text_slices(texts, _COUNT_SLICE_BYTES):
                for hashes, _ in _hash_ngrams(*_hash_letters(texts[rows]), lengths):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])


def _predict_languages(filters: LanguageFilters, texts: pa.Array) -> pa.StructArray:
    letter_hashes, text_ids = _hash_letters(texts)
    # For each row of slots and each text, a histogram of the 256 possible language bitmasks.
    histograms = np.zeros((len(filters.slots), len(texts) * 256), np.int64)
    for hashes, ngram_text_ids in _hash_ngrams(
        letter_hashes, text_ids, filters.lengths
    ):
        probes = _probe_positions(hashes, filters.slots.shape[1])
        for histogram, row in zip(histograms, filters.slots):
            masks = np.bitwise_and.reduce([row.take(positions) for positions in probes])
            histogram += np.bincount(
                ngram_text_ids * 256 + masks, minlength=len(histogram)
            )
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if filters.languages:
        histograms = histograms.reshape(-1, len(texts), 256)
        hits = np.hstack(histograms @ _BYTE_TO_BITS)[:, : len(filters.languages)]
        hit_rates = hits / np.maximum(histograms[0].sum(1, keepdims=True), 1)
        fp_rates = filters.false_positive_rates
        corrected = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
        has_letters = np.bincount(text_ids, minlength=len(texts)) > 1
        labels[has_letters] = np.array(filters.languages, object)[
            corrected.argmax(1)[has_letters]
        ]
        scores[has_letters] = corrected.max(1).clip(0, 1)[has_letters]
    columns = [pa.array(labels, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _hash_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letter hashes, with a 0 at each word boundary, and their text indices."""
    padded = [
        f" {text.decode(errors='replace')} " for text in as_bytes(texts).to_pylist()
    ]
    sizes = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    distinct_chars = [
        chr(code_point) for code_point in np.flatnonzero(np.bincount(code_points))
    ]
    lowercase_map = {
        ord(char): ord(char.lower()[0]) for char in distinct_chars if char.isalpha()
    }
    lookup = np.zeros(sys.maxunicode + 1, np.uint32)
    lookup[list(lowercase_map)] = (
        splitmix64(np.array(list(lowercase_map.values()))) >> 32 | 1
    )
    hashes = lookup.take(code_points)
    keep_mask = hashes != 0
    keep_mask[1:] |= hashes[:-1] != 0
    keep_mask[lengths_to_offsets(sizes)[:-1]] = True
    return (
        hashes[keep_mask],
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[keep_mask],
    )


def _hash_ngrams(
    letter_hashes: np.ndarray, text_ids: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each n-gram length."""
    hashes = np.ones(len(letter_hashes) + 1, np.uint32)
    for length in range(1, max(lengths) + 1):
        hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + letter_hashes[length - 1 :]
        if length in lengths:
            end_text_ids = text_ids[length - 1 :]
            same_text = text_ids[: len(hashes)] == end_text_ids
            yield hashes[same_text], end_text_ids[same_text]


def _probe_positions(hashes: np.ndarray, slot_count: int) -> list[np.ndarray]:
    return [
        (hashes * factor) >> (33 - slot_count.bit_length())
        for factor in _PROBE_MULTIPLIERS
    ]
