"""Test that table merges and reloads tolerate out-of-order, replayed and interrupted batches."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    order,
    collect_rows,
    run_sql,
    list_scratch_tables,
)
from tillroll.jobs.restatement import IncrementalRevenue
from tillroll.queries import loading, reports
from tillroll.queries.shop import Shop
from tillroll.schemas import (
    LONG,
    ORDER_FEED,
    RAW_ORDERS,
    RAW_PRODUCTS,
    STRING,
    build_schema,
)
from tillroll.sources.batch_tables import AppendTable, KeyedTable, TotalsTable
from tillroll.sources.csv_files import csv_path, read_report
from tillroll.sources.folders import materialize, scratch_scope, get_checkpoint_dir
from tillroll.sources.tables import split_by_arrival_time

KEY_COUNT_SCHEMA = build_schema(key=STRING, rows=LONG)


@pytest.fixture
def shop(spark, awkward_dir) -> Shop:
    return Shop(spark, awkward_dir)


def out_of_order_batches(feed_df) -> list:
    """Split the feed into batches regardless of arrival time, replaying the first at the end."""
    return [
        feed_df.filter(F.col(feed_df.columns[0]) % 2 == parity) for parity in (1, 0, 1)
    ]


def test_append_table_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_COUNT_SCHEMA)
    table.write(make_df(spark, KEY_COUNT_SCHEMA, [("a", 1)]), 0)
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_text("half a file")
    assert collect_rows(table.read()) == [("a", 1)]
    for value in (2, 3):
        table.write(make_df(spark, KEY_COUNT_SCHEMA, [("b", value)]), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_keyed_table_upserts_across_compactions(spark, tmp_path, either_size):
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"], compact_every=2)
    initial_rows = [("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0)]
    batches = [initial_rows, [("a", 1)], [("c", 2)], [(None, 3)]]
    for batch_id, rows in enumerate(batches):
        table.write(make_df(spark, KEY_COUNT_SCHEMA, rows), batch_id)
    assert_same_rows(table.read(), [("a", 1), ("b", 0), ("b", 0), ("c", 2), (None, 3)])
    assert not any("batch=0" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(before=1), batches[0])
    assert_same_rows(table.changes(1), [("a", 1, 1), ("a", 0, -1), ("a", 0, -1)])


def test_small_upsert_does_not_compact_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"], compact_every=1)
    table.write(
        make_df(spark, KEY_COUNT_SCHEMA, [(str(number), 0) for number in range(100)]), 0
    )
    table.write(make_df(spark, KEY_COUNT_SCHEMA, [("7", 1)]), 1)
    assert not (tmp_path / "full_copies").exists()
    assert collect_rows(table.read().filter("key = '7'")) == [("7", 1)]


def test_totals_table_drops_fully_retracted_keys(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"])
    table.add(make_df(spark, KEY_COUNT_SCHEMA, [("a", 1), (None, 2)]), 0)
    table.add(make_df(spark, KEY_COUNT_SCHEMA, [("a", -1), (None, 1)]), 1)
    assert collect_rows(table.read()) == [(None, 3)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file_uri, *_ = materialize(spark.range(3)).inputFiles()
        path = Path(urlparse(file_uri).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not path.exists()
    assert outer_df.count() == 3


def test_arrival_batches_contain_each_delivery_once_in_time_order(shop):
    feed_df = shop.table("order_feed").select("received_at", "delivery_id")
    batches = [
        sorted(collect_rows(batch)) for batch in split_by_arrival_time(feed_df, 3)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == sorted(collect_rows(feed_df))


def test_merge_restates_months_and_writes_state_only_for_changed_product(
    spark, tmp_path
):
    lamp_orders = [
        order("O1", amount=10.0),
        order("O2", amount=None, order_date="2023-01-01"),
    ]
    rake_orders = [order(f"R{n}", product="Rake", amount=float(n)) for n in range(100)]
    revenue = IncrementalRevenue(spark, tmp_path, make_df(spark, RAW_PRODUCTS, []))
    revenue.load(make_df(spark, RAW_ORDERS, lamp_orders + rake_orders))
    revenue.merge(
        make_df(
            spark, ORDER_FEED, [(1, datetime(2026, 1, 1), *order("O1", amount=30.0))]
        )
    )
    expected = [("2023-01", 10.0, 30.0, 20.0), ("2024-05", 4960.0, 4980.0, 20.0)]
    assert_same_rows(revenue.restatement(), expected)
    assert_same_rows(
        revenue.amounts.scan([1]), [("Lamp", 10.0, -1, 1), ("Lamp", 30.0, 1, 1)]
    )
    assert collect_rows(revenue.sales.scan([1]).select("product")) == [("Lamp",)] * 2


@pytest.mark.parametrize(
    "query, left",
    [
        (reports.top_customers, 0),
    ],
)
def test_query_cleans_up_intermediate_scratch_tables(
    spark, shop, tmp_path, query, left
):
    tables_before = list_scratch_tables(spark)
    result_df = query(spark, shop.data_dir, tmp_path)
    assert len(list_scratch_tables(spark) - tables_before) == left
    assert collect_rows(result_df)


def test_restated_report_reconciles_with_region_reassignments(spark, shop, tmp_path):
    loading.late_customer_restatement(spark, shop.data_dir, tmp_path)
    report_df = read_report(
        spark, csv_path(tmp_path, "regional_analysis"), "regional_analysis"
    )
    expected_sql = """
        -- uses: late_customer_restatement
        SELECT region_after, sum(order_count)::BIGINT, sum(total_revenue)
        FROM late_customer_restatement WHERE region_after IS NOT NULL GROUP BY region_after
    """
    active_regions_df = report_df.filter("order_count > 0").select(
        "region", "order_count", "total_revenue"
    )
    assert_same_rows(active_regions_df, run_sql(shop.data_dir, expected_sql))
