"""Tests for repetition metrics against a Python reference, and for quality rule thresholds."""

from collections import Counter
from random import Random

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.quality import QualityRules, assess_quality, drop_low_quality

METRIC_COLUMNS = [
    *[
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ],
    *["line_coverage", "ngram_coverage_5", "ngram_coverage_10"],
]


def reference_metrics(text: str | None) -> tuple:
    def split_words(segment: str) -> list[str]:
        return [word.decode() for word in segment.encode().split()]

    words = split_words(text or "")
    lines = (text or "").split("\n")
    word_chars = len("".join(words))
    duplicate_lines = list(
        filter(split_words, (Counter(lines) - Counter(set(lines))).elements())
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    covered_chars = [len("".join(split_words(" ".join(duplicate_lines))))]
    for ngram_size in (5, 10):
        first_seen, covered_positions = {}, set()
        for i in range(len(words) - ngram_size + 1):
            if first_seen.setdefault(tuple(words[i : i + ngram_size]), i) < i:
                covered_positions.update(range(i, i + ngram_size))
        covered_chars.append(sum(len(words[i]) for i in covered_positions))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    base_metrics = (
        len(words),
        word_chars,
        n_symbols,
        len(duplicate_lines),
        len(repeated_positions),
        base_failed,
    )
    return *base_metrics, *[n_chars / max(word_chars, 1) for n_chars in covered_chars]


def test_metrics_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "é ", "b\n", "\n", "#| ", "😀", "\r\n", "  ", "A "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(200)
    ]
    rows += EDGE_CASE_ROWS
    result = assess_quality(documents(spark, rows)).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        result, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_query_matches_reference_and_keeps_valid_sample_documents(spark):
    result = queries.document_quality(spark, sample_data_dir("sf0.001"))
    rows = sample_rows("sf0.001", "doc_id", "text")
    assert_same_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert result.filter("base_failed AND kept").isEmpty()
    assert (
        result.filter("kept").count() >= 0.98 * result.filter("NOT base_failed").count()
    )


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    def unique_words(count: int) -> str:
        return " ".join(f"word{n:06d}" for n in range(count))

    long_line = "x" * 200
    cases = {
        unique_words(49): "too_few_words",
        unique_words(50): None,
        unique_words(25) + " a" * 25: None,
        unique_words(25) + " a" * 26: "repeated_words",
        "\n".join([unique_words(60), long_line, long_line]): None,
        "\n".join([unique_words(59), long_line, long_line]): "repeated_lines",
        f"{unique_words(180)} {unique_words(20)}": None,
        f"{unique_words(179)} {unique_words(21)}": "repeated_10grams",
        f"{unique_words(50)} {unique_words(10)}": None,
        f"{unique_words(50)} {unique_words(11)}": "repeated_5grams",
    }
    docs = documents(spark, enumerate(cases))
    assert dict(collect_rows(assess_quality(docs).select("text", "reason"))) == cases
    assert_same_rows(
        drop_low_quality(docs).select("text"), [(t,) for t in cases if not cases[t]]
    )
    assert drop_low_quality(docs, QualityRules(0, 1, 1, {})).count() == len(cases)


def test_preserves_extra_columns_and_overwrites_metric_columns(spark):
    docs = with_conflicting_columns(documents(spark, [(1, random_text(1, 60))]))
    assert drop_low_quality(docs).columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(assess_quality(assess_quality(docs)), assess_quality(docs))


def test_empty_input_returns_empty_output(spark):
    assert collect_rows(assess_quality(documents(spark, []))) == []
