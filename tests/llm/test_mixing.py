"""Tests for source targets, shard quota allocation and the resulting source mix."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, sample_data_dir, settings
from tillroll.llm import queries
from tillroll.llm.mixing import (
    MixRecipe,
    mix_report,
    mix_sources,
    compute_shard_quota,
    compute_source_targets,
)

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixRecipe(
    {"hot": 1, "b": 2, None: 3, "odd": 1}, budget=1.2, block_words=40, shard_blocks=50
)
ROWS = [
    (n, random_text(n, Random(n).randrange(1, 40)), source)
    for n, source in enumerate(
        ["hot"] * 900 + ["b"] * 500 + [None] * 100 + ["unnamed"] * 20
    )
]


def assert_near_targets(report) -> None:
    excess_error = F.abs(F.sum("taken") - F.max("target")) - F.max("size") / 2
    assert all(
        excess <= 0
        for _, excess in collect_rows(report.groupBy("source").agg(excess_error))
    )
    assert report.filter("taken NOT IN (0, size, 2 * size)").isEmpty()


def test_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 90, "c": 400, "d": 500, "empty": 0}
    weights = {"a": 3, "b": 1, "c": 1, "d": 2, "empty": 3}
    targets = compute_source_targets(sizes, MixRecipe(weights, budget=1.4))
    assert targets == pytest.approx({"a": 20, "b": 180, "c": 400, "d": 800, "empty": 0})
    assert compute_source_targets(sizes, MixRecipe(weights, budget=9)) == {
        source: 2 * sizes[source] for source in sizes
    }


def test_shard_quotas_are_exact_disjoint_and_hypergeometric():
    quotas = np.array([60_000, 30_000, 9_999, 1, 0])
    shard_count = 500
    shard_quotas = [
        compute_shard_quota(quotas, shard, shard_count, seed=3)
        for shard in range(shard_count)
    ]
    offsets, counts = map(np.array, zip(*shard_quotas))
    assert (counts.sum(0) == quotas).all() and (counts.sum(1) == 200).all()
    assert (offsets == np.cumsum(counts, 0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(200 * 0.6 * 0.4, rel=0.2)


def test_mix_meets_targets_and_matches_report(spark, either_size):
    docs = make_df(spark, SCHEMA, ROWS)
    report = mix_report(docs, RECIPE)
    assert_near_targets(report)
    mixed_rows = collect_rows(mix_sources(docs, RECIPE, "shard"))
    shard_assignments = collect_rows(report.select("doc_id", F.explode("shards")))
    assert Counter(mixed_rows) == Counter(
        (*ROWS[doc_id], shard) for doc_id, shard in shard_assignments
    )
    shards = [shard for *_, shard in mixed_rows]
    assert shards == sorted(shards) and shards[-1] > 10
    for shard in set(shards):
        assert {row[2] for row in mixed_rows if row[3] == shard} == {"hot", "b", None}


def test_last_sampled_document_best_fits_remaining_budget(spark):
    rows = [(n, random_text(n, 1000), "b") for n in range(9)] + [
        (9, random_text(9, 1000 // 4), "b")
    ]
    for seed in range(3):
        recipe = MixRecipe({"b": 1}, budget=1251 / 9250, seed=seed)
        assert (
            mix_report(make_df(spark, SCHEMA, rows), recipe)
            .agg(F.sum("taken"))
            .first()[0]
            == 1250
        )


def test_output_order_depends_only_on_seed(spark):
    baseline_rows = collect_rows(mix_sources(make_df(spark, SCHEMA, ROWS), RECIPE))
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        repartitioned_df = make_df(spark, SCHEMA, ROWS[::-1]).repartition(7)
        assert collect_rows(mix_sources(repartitioned_df, RECIPE)) == baseline_rows
    reseeded_recipe = MixRecipe(**vars(RECIPE) | {"seed": 1})
    assert (
        collect_rows(mix_sources(make_df(spark, SCHEMA, ROWS), reseeded_recipe))
        != baseline_rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [(1, "the same row", "b")] * 200
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    upsampled_df = mix_sources(docs, MixRecipe({"odd": 1, "b": 1}, budget=2))
    assert upsampled_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    non_blank_rows = [row for row in rows if (row[1] or "").strip()]
    assert Counter(row[:3] for row in collect_rows(upsampled_df)) == Counter(
        non_blank_rows * 2
    )
    report = mix_report(docs, MixRecipe({"b": 1}, budget=0.005))
    assert report.count() == len(rows)
    assert_near_targets(report)


def test_empty_input_or_null_text_returns_empty_mix(spark):
    assert collect_rows(mix_report(make_df(spark, SCHEMA, []), RECIPE)) == []
    assert (
        collect_rows(mix_sources(make_df(spark, SCHEMA, [(1, None, None)]), RECIPE))
        == []
    )


def test_default_recipe_sorts_sources_by_code_point_with_nulls_last(spark):
    docs = make_df(
        spark, SCHEMA, [(1, "x", source) for source in (None, "a", "é", "B", "")]
    )
    assert queries.default_mix_recipe(docs).weights == {
        "": 3,
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_query_meets_targets_on_sample_data(spark):
    report = queries.source_mix(spark, sample_data_dir("sf0.001"))
    assert_near_targets(report)
    sources = report.select("source", "source_size", "target").distinct()
    total_words, total_target = sources.agg(
        F.sum("source_size"), F.sum("target")
    ).first()
    assert total_target == pytest.approx(1.5 * total_words)
