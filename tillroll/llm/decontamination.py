"""Benchmark decontamination by winnowing (Schleimer et al., 2003), in plain Spark SQL.

A window of words is fingerprinted by its k-gram with the minimum hash. Adjacent windows usually
share a fingerprint, so each text produces few of them, while identical windows always produce the
same one. When a document fingerprint matches the benchmark, the match is extended to the enclosing
windows, which are compared exactly. There are no false negatives, and hash collisions do not
affect the result.

The corpus is never shuffled: a fixed-size Bloom filter discards nearly all fingerprints during the
scan, and only the remaining candidates are shuffled, each with a few words of context.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import pack_rows, text_key
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import measured, measure_size
from tillroll.sources.folders import materialize

# Matches runs of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Number of 64-bit cells in the Bloom filter. This caps the broadcast at 32 MiB of rows.
_FILTER_SIZE = 2**21
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for flagging a document as contaminated."""

    # Window size in consecutive words. A shorter benchmark item is treated as a single window.
    window_words: int = 13
    # Minimum percentage of a document's words that must be covered by matching windows.
    min_percent: float = 5
    # K-gram size in words. Smaller values give fewer fingerprints but more false-positive
    # candidates; results are unaffected.
    gram_words: int = 7


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Compute the overlap of each row of `docs` with the `benchmark` items (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by matching windows), the sorted `item_ids`
    of those windows, `spans` (matched word ranges, zero-based and end-exclusive) and
    `contaminated`. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Null and empty texts have no words and never match. Texts are never truncated. Each row gets
    the result for its own text, even if ids are null or duplicated. Benchmark rows that share an id
    count as one item; a row with a null id still matches but is omitted from `item_ids`. Other
    columns are ignored. An empty benchmark flags nothing, and empty `docs` gives an empty result.
    """
    n_words = F.coalesce(
        F.regexp_count("text", F.lit(_MIXED_CASE_WORD_PATTERN)), F.lit(0)
    )
    word_counts = docs.select(text_key(), n_words.cast("long").alias("n_words"))
    return lookup_join(
        word_counts, measured(_compute_overlaps(docs, benchmark, rule)), ["key"]
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` flags as contaminated, leaving the rest unchanged."""
    keys = measured(
        _compute_overlaps(docs, benchmark, rule).filter("contaminated").select("key")
    )
    return lookup_join(pack_rows(docs, text_key()), keys, ["key"], "left_anti").select(
        "row.*"
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row of overlap statistics for each `key` with at least one match."""
    if min(rule.window_words, rule.gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word")
    windows = materialize(_benchmark_windows(benchmark, rule))
    matches = _extend_seeds(materialize(_find_seeds(docs, windows, rule)), windows)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    overlaps = matches.groupBy("key", "n_words").agg(
        _merge_spans(F.sort_array(F.collect_set(span))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    contaminated = 100 * n_hit >= F.col("n_words").cast("long") * rule.min_percent
    return overlaps.withColumns({"n_hit": n_hit, "contaminated": contaminated}).drop(
        "n_words"
    )


def _benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each `window` with its `length`, its `fingerprint` and that k-gram's `offset`.

    The corpus is winnowed once per `width`. To limit the number of distinct widths, a short item
    uses the largest power of two that fits its length and is fingerprinted on that prefix.
    """
    items = benchmark.select("item_id", _split_words().alias("words"))
    size = F.size("words")
    windows = items.select(
        "*",
        F.explode(
            _range_or_null(
                F.least(size, F.greatest(size - rule.window_words + 1, F.lit(1)))
            )
        ),
    ).select(
        "item_id", F.slice("words", F.col("col") + 1, rule.window_words).alias("words")
    )
    short_widths = [
        2**power for power in reversed(range((rule.window_words - 1).bit_length()))
    ]
    candidates = []
    for width in [rule.window_words, *short_widths]:
        k = _kgram_size(width, rule)
        hashes = F.array(*[_kgram_hash(F.lit(pos), k) for pos in range(width - k + 1)])
        min_hash = F.array_min(hashes)
        offset = (width - k + 1 - F.array_position(F.reverse(hashes), min_hash)).cast(
            "int"
        )
        fields = {"width": F.lit(width), "fingerprint": min_hash, "offset": offset}
        candidate = F.struct(*[value.alias(name) for name, value in fields.items()])
        candidates.append(F.when(size >= width, candidate))
    return windows.select(
        "item_id",
        F.concat_ws(" ", "words").alias("window"),
        size.alias("length"),
        F.inline(F.array(F.coalesce(*candidates))),
    )


def _find_seeds(docs: DataFrame, windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return document fingerprints that pass the benchmark's Bloom filter, with context words."""
    cell = F.pmod("fingerprint", F.lit(_FILTER_SIZE)).alias("cell")
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(fingerprint >> {n} & 63))" for n in (24, 30, 36))
    )
    bloom_filter = F.broadcast(windows.groupBy(cell).agg(F.bit_or(bits).alias("bits")))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    tokenized = docs.select(text_key(), _split_words().alias("words"))
    context_start = F.greatest(F.col("at") - rule.window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * rule.window_words - 1)
    seeds = [
        _winnow(tokenized, width, _kgram_size(width, rule))
        .select("*", cell)
        .join(bloom_filter, "cell")
        .filter(F.col("bits").bitwiseAND(bits) == bits)
        .select(
            "key",
            F.size("words").alias("n_words"),
            F.lit(width).alias("width"),
            "fingerprint",
            "at",
            context_start.alias("context_start"),
            context.alias("context"),
        )
        for width in widths or [rule.window_words]
    ]
    return reduce(DataFrame.union, seeds)


def _winnow(tokenized: DataFrame, width: int, k: int) -> DataFrame:
    """Emit a row for each k-gram with the minimum hash in a window; ties go to the rightmost."""
    n_grams = width - k + 1
    hashes = F.transform(
        _range_or_null(F.size("words") - k + 1), lambda pos: _kgram_hash(pos, k)
    )
    windows = tokenized.withColumn("hashes", hashes).withColumn(
        "start", F.explode(_range_or_null(F.size("words") - width + 1))
    )
    start = F.col("start")
    min_hash = F.col("fingerprint")
    prev_hash, *window_hashes = [F.get("hashes", start + i) for i in range(-1, n_grams)]
    # The selection changes only if the previous minimum left the window or the newest k-gram is
    # the minimum.
    changed = (start == 0) | (prev_hash < min_hash) | (window_hashes[-1] == min_hash)
    positions = [
        F.when(window_hashes[i] == min_hash, start + i)
        for i in reversed(range(n_grams))
    ]
    selected = windows.withColumn(
        "fingerprint", F.least(window_hashes[0], *window_hashes)
    ).filter(changed)
    return selected.withColumn("at", F.coalesce(*positions))


def _extend_seeds(seeds: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend each seed to candidate windows and match them exactly against the benchmark.

    A seed is extended once per distinct offset and length of its fingerprint. Both steps are
    equi-joins, so a k-gram shared by many items does not multiply the candidates.
    """
    alignments = windows.select("width", "fingerprint", "offset", "length").distinct()
    start = F.col("at") - F.col("offset")
    words = F.slice("context", start - F.col("context_start") + 1, F.col("length"))
    window = F.when(start >= 0, F.concat_ws(" ", words))
    candidates = lookup_join(
        seeds, alignments, ["width", "fingerprint"], "inner"
    ).select("key", "n_words", start.alias("start"), window.alias("window"))
    window_lookup = measure_size(windows.select("window", "length", "item_id"))
    return lookup_join(candidates, window_lookup, ["window"], "inner")


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge(acc: Column, span: Column) -> Column:
        last = acc["last"]
        extended = last.withField("end", F.greatest(last.end, span.end))
        flushed = acc.withField("done", finish(acc)).withField("last", span)
        return F.when(
            span.start <= last.end, acc.withField("last", extended)
        ).otherwise(flushed)

    def finish(acc: Column) -> Column:
        return F.concat(acc["done"], F.array(acc["last"]))

    initial = F.struct(
        F.array().cast(_SPANS_TYPE).alias("done"), spans[0].alias("last")
    )
    return F.aggregate(spans, initial, merge, finish)


def _split_words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0), F.array()
    )


def _kgram_size(width: int, rule: OverlapRule) -> int:
    return min(rule.gram_words, width // 2 + 1)


def _kgram_hash(start: Column, k: int) -> Column:
    return F.xxhash64(*[F.get("words", start + i) for i in range(k)])


def _range_or_null(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or null if the range is empty."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))
