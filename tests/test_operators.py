"""Test joins, medians, ordering and sampling on skewed data against plain Python references."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import inf, nan
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_rows, settings
from tillroll.operators.joins import lookup_join
from tillroll.operators.medians import compute_group_medians
from tillroll.operators.ordering import (
    with_row_number,
    with_previous_row,
    with_running_totals,
)
from tillroll.operators.sampling import sample_per_group
from tillroll.operators.sizing import is_small, measured, sized

FACT_ROWS = [
    (key, number)
    for number, key in enumerate(["hot"] * 150 + [None] * 60 + [*"abc"] * 5)
]
DIMENSION_ROWS = [
    ("hot", "x"),
    ("hot", "y"),
    ("a", "z"),
    (None, "none"),
    ("unused", "u"),
]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(spark, either_size, how, null_safe):
    expected = []
    for fact in FACT_ROWS:
        matches = [
            (*fact, tag)
            for key, tag in DIMENSION_ROWS
            if key == fact[0] and (key or null_safe)
        ]
        expected += {
            "left": matches or [(*fact, None)],
            "inner": matches,
            "left_semi": [fact] if matches else [],
            "left_anti": [] if matches else [fact],
        }[how]
    fact_df = make_df(spark, "key string, number int", FACT_ROWS)
    dimension_df = make_df(spark, "key string, tag string", DIMENSION_ROWS)
    assert_same_rows(
        lookup_join(fact_df, dimension_df, ["key"], how, null_safe), expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(3200, numPartitions=32).select(
        F.lit("hot").alias("key"), "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = lookup_join(
            fact_df,
            make_df(spark, "key string, tag string", DIMENSION_ROWS[:1]),
            ["key"],
        )
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id(), "tag"))
        )
    assert sum(partition_sizes.values()) == 3200
    assert max(partition_sizes.values()) < 3200 / 3


def test_lookup_join_distributes_hot_key_from_single_input_partition(
    spark, as_if_large
):
    fact_df = spark.range(3200, numPartitions=1).select(F.lit("hot").alias("key"), "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = lookup_join(
            fact_df,
            make_df(spark, "key string, tag string", DIMENSION_ROWS[:1]),
            ["key"],
        )
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id(), "tag"))
        )
    assert sum(partition_sizes.values()) == 3200
    assert max(partition_sizes.values()) < 3200 / 3


@pytest.mark.parametrize("check", [sized, measured])
def test_highly_compressed_table_is_not_broadcast(spark, tmp_path, check):
    path = str(tmp_path / "repetitive")
    spark.range(2000).select(
        "id", F.repeat(F.lit("x"), 50_000).alias("text")
    ).write.parquet(path)
    df = spark.read.parquet(path)
    assert is_small(df)
    assert not check(df).fits_broadcast


def test_broadcast_requires_measured_size_within_threshold(spark):
    df = make_df(
        spark,
        "word string, tags array<string>",
        [("x" * 500, ["y" * 500]), (None, None)],
    )
    for threshold, should_fit in (("1000", False), ("1100", True)):
        conf = {
            "spark.tillroll.smallBytes": "-1",
            "spark.tillroll.broadcastBytes": threshold,
        }
        with settings(spark, conf):
            assert sized(df).fits_broadcast is should_fit


def test_medians_are_exact(spark, either_size):
    rng = Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(301)],
        "crowded": [1000 + rng.random() ** 9 * 1e-3 for _ in range(2000)],
        "two humps": [1 + n * 1e-6 for n in range(50)] + [1e9 + n for n in range(50)],
        "mostly equal": [7.0] * 500 + [rng.uniform(6.99, 7.01) for _ in range(100)],
        "zeros": [0.0, -0.0, 5e-324, -1.0, 1.0],
        "extremes": [1.7e308, -1.7e308, 1.6e308],
        "single": [4.2],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [
        (key, value) for key in ("single", "no values") for value in (None, nan, inf)
    ]
    medians_df = compute_group_medians(
        make_df(spark, "key string, value double", rows), ["key"], "value"
    )
    assert dict(collect_rows(medians_df)) == {
        key: median(values) for key, values in groups.items()
    }


def test_median_weights_act_as_frequencies(spark, either_size):
    rows = [
        ("a", 1.0, 5 * 10**11),
        ("a", 3.0, 5 * 10**11),
        ("b", 1.0, 2),
        ("b", 9.0, 1),
    ]
    df = make_df(spark, "key string, value double, n long", rows)
    assert dict(
        collect_rows(compute_group_medians(df, ["key"], "value", weight="n"))
    ) == {"a": 2.0, "b": 1.0}


def test_row_numbers_are_consecutive(spark, either_size):
    numbered_df = with_row_number(
        make_df(spark, "key string, number int", FACT_ROWS), [F.desc("number")]
    )
    assert_same_rows(
        numbered_df, [(*fact, len(FACT_ROWS) - fact[1]) for fact in FACT_ROWS]
    )


def test_running_totals_and_previous_rows_are_computed_per_group(spark, either_size):
    groups = defaultdict(list)
    for key, number in FACT_ROWS:
        groups[key].append(number)
    df = make_df(
        spark, "key string, number int", Random(5).sample(FACT_ROWS, len(FACT_ROWS))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        totals_df = with_running_totals(
            df, ["number"], {"total": F.col("number")}, ["key"]
        )
        lagged_df = with_previous_row(df, ["key"], ["number"], ["number"])
    assert_same_rows(
        totals_df.select("number", "total"),
        [
            pair
            for numbers in groups.values()
            for pair in zip(numbers, accumulate(numbers))
        ],
    )
    assert_same_rows(
        lagged_df.select("number", F.col("previous.number").alias("before")),
        [
            pair
            for numbers in groups.values()
            for pair in zip(numbers, [None, *numbers])
        ],
    )


def test_sample_has_exact_size_and_is_independent_of_input_order(spark):
    population = [("big", number % 40) for number in range(400)] + [(None, None)] * 3
    samples = [
        Counter(
            collect_rows(
                sample_per_group(make_df(spark, "key string, n int", rows), ["key"], 25)
            )
        )
        for rows in (population, population[::-1])
    ]
    assert samples[0] == samples[1]
    assert Counter(key for key, _ in samples[0].elements()) == {"big": 25, None: 3}
    assert samples[0] <= Counter(population)


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    # In each of the 400 groups, 30 of the 90 rows are identical.
    df = spark.range(400 * 90).selectExpr(
        "id DIV 90 AS key", "greatest(id % 90, 29) AS n"
    )
    sample = collect_rows(sample_per_group(df, ["key"], 10))
    assert sum(n == 29 for _, n in sample) / len(sample) == pytest.approx(
        1 / 3, abs=0.025
    )
