"""Test bounds on shuffle volume and on per-task input size and memory. All data is synthetic."""

import gzip
from datetime import datetime
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    order,
    collect_rows,
    settings,
    collect_task_metrics,
    write_tables,
)
from tillroll.jobs import refresh, repair
from tillroll.operators.medians import log_bucket, compute_histogram_medians
from tillroll.operators.screening import filter_by_keys
from tillroll.plans.cleaning import clean_customers, typed_orders
from tillroll.plans.quality import column_profile
from tillroll.queries import loading, reports, steps
from tillroll.schemas import DATASET_SCHEMAS, ORDER_FEED, RAW_ORDERS
from tillroll.sources.csv_files import csv_path, write_csv

NO_BROADCAST_CONF = {
    "spark.tillroll.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def shuffled(spark, tmp_path):
    def measure_shuffle_write(
        action, unit: str = "Records", conf: dict = NO_BROADCAST_CONF
    ) -> int:
        with settings(spark, conf):
            tasks = collect_task_metrics(spark, tmp_path / "log", action)
        return sum(
            task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
        )

    return measure_shuffle_write


@pytest.mark.parametrize("null_safe", [False, True])
def test_filter_by_keys_is_exact_for_large_key_set(spark, null_safe):
    keys = [None, 0, *range(40_000)]
    filter_keys = {None, *range(0, 40_000, 2)}
    matching_keys = filter_keys if null_safe else filter_keys - {None}
    fact_df, keys_df = (
        make_df(spark, "key long", zip(values)) for values in (keys, filter_keys)
    )
    with settings(spark, NO_BROADCAST_CONF):
        for how, keep_matches in (("left_semi", True), ("left_anti", False)):
            expected = [
                (key,) for key in keys if (key in matching_keys) == keep_matches
            ]
            assert_same_rows(
                filter_by_keys(fact_df, keys_df, ["key"], how, null_safe), expected
            )


def test_deduplication_avoids_shuffling_full_order_rows(spark, shuffled):
    rng = Random(4)
    rows = [order(f"O{n}", product=rng.randbytes(100).hex()) for n in range(3000)]
    rows += [order(None)] * 2
    orders_df = typed_orders(make_df(spark, RAW_ORDERS, rows + rows[:1]))
    repaired_df = orders_df.withColumns(
        {f"old_{name}": F.col(name) for name in ("customer_id", "product")}
    )

    def check_deduplication():
        deduplicated_df, repair_log_df = repair._deduplicate_orders(repaired_df)
        assert_same_rows(deduplicated_df.select("order_id"), [row[:1] for row in rows])
        assert collect_rows(
            repair_log_df.select("order_id", "row_count", "dropped_rows")
        ) == [("O0", 2, 1)]

    assert shuffled(check_deduplication, "Bytes") < 50 * len(rows)


@pytest.fixture
def largest_part(spark, tmp_path):
    def measure_max_part_rows(query, table: str) -> int:
        data_dir = write_tables(
            tmp_path / "data",
            raw_orders=[order(f"O{n}") for n in range(1000)],
            raw_customers=[customer()],
            raw_products=[("P1", "Lamp", "Home", 10.0)],
        )
        with settings(spark, {"spark.tillroll.csvPartRows": "100"}):
            query(spark, data_dir, tmp_path / "out")
        parts = (tmp_path / "out").rglob(f"{table}.csv/part-*")
        row_counts = [len(part.read_text().splitlines()) - 1 for part in parts]
        assert sum(row_counts) == 1000
        return max(row_counts)

    return measure_max_part_rows


def test_clean_orders_limits_rows_per_part_file(largest_part):
    assert largest_part(reports.clean_orders, "orders_clean") == 100


def test_full_refresh_reads_gzip_input_and_overwrites_gzip_output(spark, tmp_path):
    raw_tables = {
        "customers": [customer(name='Ada "A",\nB')],
        "orders": [order(), order("O2", amount=None)],
        "products": [("P1", "Lamp", "Home", 10.0)],
    }
    for name, rows in raw_tables.items():
        write_csv(
            make_df(spark, DATASET_SCHEMAS[name], rows),
            csv_path(tmp_path, name),
            gzip=True,
        )
    with gzip.open(min(tmp_path.glob("orders.csv/part-*")), "rt") as part:
        assert part.readline().startswith("order_id,")
    stale_df = make_df(spark, RAW_ORDERS, [order("stale")])
    write_csv(stale_df, csv_path(tmp_path / "out", "orders_clean"), gzip=True)
    outputs = collect_rows(refresh.full_refresh(spark, tmp_path, tmp_path / "out"))
    assert {("customers_clean", 1, 6, None), ("orders_clean", 2, 7, 20.0)} < set(
        outputs
    )
    assert not list((tmp_path / "out").rglob("*.gz"))


def test_analysis_input_limits_rows_per_part_file(largest_part):
    assert largest_part(loading.run_analysis, "orders_clean") == 100


def make_orders_and_refunds(spark) -> tuple:
    """Return raw orders, a feed that refunds the first 20, and the expected rows after merging."""
    rows = [order(f"O{n}") for n in range(5000)] + [order(None)] * 2
    refunds = [order(f"O{n}", status="refund") for n in range(20)]
    feed = [(n, datetime(2026, 1, 1), *row) for n, row in enumerate(refunds)]
    return (
        make_df(spark, RAW_ORDERS, rows),
        make_df(spark, ORDER_FEED, feed),
        refunds + rows[20:],
    )


def test_histogram_medians_handle_retractions_without_shuffling_full_history(
    spark, shuffled
):
    rng = Random(5)
    current_amounts = {
        "Lamp": [rng.lognormvariate(3, 1) for _ in range(20_000)],
        "Rake": [1.0, 900.0],
    }
    for size in range(1, 25):
        current_amounts[f"Item {size}"] = rng.choices(
            [-7.0, 0.0, 5.0, 5.01, 5.02, 80.0], k=size
        )
    deltas = [
        (name, value, 1) for name, values in current_amounts.items() for value in values
    ]
    deltas += [
        (name, 5.005, delta) for name in (*current_amounts, "Gone") for delta in (3, -3)
    ]
    counts_df = make_df(spark, "product string, amount double, rows long", deltas)
    histogram_df = counts_df.withColumn("slice", log_bucket(F.col("amount")))

    def check_medians():
        expected = [(name, median(values)) for name, values in current_amounts.items()]
        assert_same_rows(
            compute_histogram_medians(counts_df, histogram_df, "product", "amount"),
            expected,
        )

    assert shuffled(check_medians, conf={}) < len(deltas) / 5


def test_order_export_limits_rows_per_part_file(largest_part):
    assert largest_part(steps.read_csv, "exported_orders") == 100


def test_cleaning_input_limits_rows_per_part_file(largest_part):
    assert largest_part(loading.run_cleaning, "orders") == 100


def test_column_profile_task_memory_stays_bounded_as_cardinality_grows(spark, tmp_path):
    def measure_peak_memory(row_count: int) -> int:
        id_col = F.col("id")
        df = spark.range(row_count, numPartitions=1).select(
            F.when(id_col % 10 > 0, F.lpad(id_col.cast("string"), 100, "0")).alias(
                "text"
            ),
            F.when(id_col == 1, 0.0)
            .when(id_col == 2, -0.0)
            .otherwise(float("nan"))
            .alias("zero"),
        )
        expected = [
            (
                "t",
                "text",
                row_count,
                row_count // 10,
                row_count - row_count // 10,
                0,
                0,
                100,
            ),
            ("t", "zero", row_count, row_count - 2, 1, None, None, None),
        ]

        def check_profile():
            assert_same_rows(column_profile({"t": df}), expected)

        with settings(spark, {"spark.tillroll.taskRows": "50000"}):
            tasks = collect_task_metrics(
                spark, tmp_path / str(row_count), check_profile
            )
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(1_000_000) < 1.5 * measure_peak_memory(100_000)
