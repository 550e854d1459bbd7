"""Test that streaming results are unaffected by out-of-order input, restarts and batch replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    order,
    collect_rows,
    settings,
    write_part,
    write_tables,
)
from tillroll.schemas import DATASET_SCHEMAS, ORDER_FEED
from tillroll.sources.tables import stream_table
from tillroll.streaming.intake import DistinctOrders
from tillroll.streaming.job import StreamJob
from tillroll.streaming.lifecycle import OrdersAfterSignup

FEEDS = ("order_feed", "customer_feed", "csv_uploads")
START_TIME = datetime(2026, 1, 1)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Run a query on three out-of-order batches. The job fails after writing the second but before
    Spark commits it, so the restart replays it. The runner returns (result, data directory).
    """
    store_batch = StreamJob._store_batch

    def store_then_fail(job, batch_df, batch_id):
        store_batch(job, batch_df, batch_id)
        raise RuntimeError("a stop made up for the test")

    def run_with_failure(query):
        tables = generate_edge_case_tables()
        static_tables = {
            name: rows for name, rows in tables.items() if name not in FEEDS
        }
        data_dir = write_tables(tmp_path / "data", **static_tables)
        out_dir = tmp_path / "out"

        def run_batch(batch_index: int):
            for feed in FEEDS:
                write_part(
                    data_dir, feed, tables[feed][batch_index::3], f"more-{batch_index}"
                )
            return query(spark, data_dir, out_dir)

        run_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="a stop"
        ):
            patch.setattr(StreamJob, "_store_batch", store_then_fail)
            run_batch(1)
        return run_batch(2), data_dir

    return run_with_failure


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch of (hours since START_TIME, order), run the query and return sorted rows."""
    data_dir = write_tables(tmp_path / "data")
    sent_rows = []

    def run_batch(query, *deliveries):
        rows = [
            (len(sent_rows) + index, START_TIME + timedelta(hours=hours), *row)
            for index, (hours, row) in enumerate(deliveries)
        ]
        sent_rows.extend(rows)
        write_part(data_dir, "order_feed", rows, f"more-{len(sent_rows)}")
        return sorted(collect_rows(query(spark, data_dir, tmp_path / "out")))

    return run_batch


def test_running_job_processes_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_feed=[(1, START_TIME, *order())])
    job = DistinctOrders(spark, tmp_path / "out")
    streaming_query = job.start(
        stream_table(spark, data_dir, "order_feed"), every="1 second"
    )
    try:
        streaming_query.processAllAvailable()
        write_part(
            data_dir,
            "order_feed",
            [(2, START_TIME, *order()), (3, START_TIME, *order("O2"))],
            "more",
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_same_rows(job.result(), [order(), order("O2")])


def test_salts_only_hot_accounts_using_initial_partition_count(spark, tmp_path):
    orders_df = make_df(
        spark, "customer_id string", zip(["hot"] * 1000 + [*map(str, range(3000))])
    )
    for subdir, num_partitions, expected_salts in (
        ("a", 8, 2),
        ("b", 2000, 500),
        ("a", 2000, 2),
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            job = OrdersAfterSignup(spark, tmp_path / subdir, orders_df)
        assert collect_rows(job.hot_accounts.read()) == [("hot", expected_salts)]
