"""Tests for language identification on held-out text."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.language_id import identify_language, train_language_filters

LABELLED_SCHEMA = "lang string, text string"


def synthetic_language_text(language_id: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language with its own set of syllables."""
    syllable_rng = Random(language_id)
    text_rng = Random(f"{language_id} {seed}")
    alphabet = "абвгдежзиклмнопр" if language_id % 3 == 0 else "abcdefghiklmnopé"
    syllables = ["".join(syllable_rng.choices(alphabet, k=3)) for _ in range(25)]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(num_words))


def test_identifies_many_languages_despite_label_noise(spark):
    rows = [
        (f"l{n}", synthetic_language_text(n, seed, 80))
        for n in range(11)
        for seed in range(20)
    ]
    rows += [
        (f"l{n}", synthetic_language_text(other, 99, 20))
        for n in range(11)
        for other in range(11)
    ]
    rows += [("l0", synthetic_language_text(0, seed, 80)) for seed in range(200)] + [
        (None, "zzz"),
        ("mute", None),
    ]
    filters = train_language_filters(make_df(spark, LABELLED_SCHEMA, rows))
    assert len(filters.languages) == 11
    held_out_rows = [
        (f"l{n}", synthetic_language_text(n, -seed, 6).upper())
        for n in range(11)
        for seed in range(1, 11)
    ]
    predictions = identify_language(
        make_df(spark, LABELLED_SCHEMA, held_out_rows), filters
    )
    assert predictions.filter(
        "lang_pred = lang AND score BETWEEN 0.5 AND 1"
    ).count() == len(held_out_rows)


def test_saturated_filter_false_positives_do_not_skew_prediction(spark):
    rng = Random(1)
    high_entropy_text = "".join(rng.choices("абвгдежзиклмнопрстуфхцчшщыэюя", k=3000))
    rows = [("rich", high_entropy_text), ("poor", synthetic_language_text(1, 0, 500))]
    filters = train_language_filters(
        make_df(spark, LABELLED_SCHEMA, rows), slot_bits=13
    )
    assert filters.false_positive_rates[1] > 0.6
    unseen_script_text = "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=3000))
    docs = documents(
        spark, [(1, f"{synthetic_language_text(1, 1, 100)} {unseen_script_text}")]
    )
    (prediction,) = collect_rows(
        identify_language(docs, filters).select("lang_pred", "score")
    )
    assert prediction == ("poor", pytest.approx(700 / 3700, abs=0.04))


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    filters = train_language_filters(
        make_df(spark, LABELLED_SCHEMA, [("b", "w w w"), ("a", "w w w")])
    )
    rows = [*EDGE_CASE_ROWS, (1, "123 😀 _²"), (2, "漢")]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows)), filters
    )
    assert identify_language(predictions, filters).columns[2:] == [
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "score",
    ]
    expected = [
        (doc_id, "a" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert_same_rows(predictions.select("doc_id", "lang_pred"), expected)
    assert predictions.filter(
        "score NOT BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()


def test_prediction_is_independent_of_adjacent_rows(spark):
    filters = train_language_filters(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(f"l{n}", synthetic_language_text(n, 0, 99)) for n in (1, 2)],
        )
    )
    texts = [
        synthetic_language_text(1, 5, 3),
        "x",
        synthetic_language_text(1, 5, 3),
        None,
        "!",
        synthetic_language_text(1, 5, 3),
    ]
    predictions = identify_language(
        documents(spark, enumerate(texts)).coalesce(1), filters
    )
    assert predictions.select("text", "lang_pred", "score").distinct().count() == len(
        set(texts)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    filters = train_language_filters(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_rows(identify_language(documents(spark, [(1, "a")]), filters)) == [
        (1, "a", "und", 0)
    ]
    assert collect_rows(identify_language(documents(spark, []), filters)) == []


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] >= 0.97
