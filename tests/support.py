"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.queries.definitions import prepend_ctes
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.folders import new_scratch_path

LARGE_DATA_CONF = {
    "spark.tillroll.smallBytes": "-1",
    "spark.tillroll.tinyBytes": "-1",
    "spark.tillroll.broadcastBytes": "-1",
    "spark.tillroll.taskRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows an action reads from files. `log_dir` is created for the event log."""
    task_metrics = collect_task_metrics(spark, log_dir, action)
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run an action and return its per-task metrics. `log_dir` is created for the event log."""
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the session's current scratch tables."""
    return set(Path(urlparse(new_scratch_path(spark)).path).parent.iterdir())


def order(
    order_id="O1",
    customer_id="C1",
    product="Lamp",
    amount=10.0,
    order_date="2024-05-15",
    status="completed",
) -> tuple:
    """Build a raw order row with valid defaults that tests can override."""
    return order_id, customer_id, product, amount, order_date, status


def customer(
    customer_id="C1",
    name="Ada",
    email="ada@shop.example",
    region="North",
    signup_date="2023-01-10",
) -> tuple:
    """Build a synthetic raw customer row with valid defaults that tests can override."""
    return customer_id, name, email, region, signup_date


def make_df(spark: SparkSession, schema, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, with size statistics. `schema` may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def write_part(
    data_dir: Path, table: str, rows: Iterable[Sequence], part: str = "0"
) -> None:
    """Write the rows as a Parquet part file of an input table in `data_dir`."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write, then rename, so a running streaming query never sees a partial file.
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[table], rows), table_dir / "_unfinished"
    )
    (table_dir / "_unfinished").rename(table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_part(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL on `data_dir`. A `-- uses:` line imports the library's SQL definitions."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        return connection.sql(prepend_ctes(statement)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result matches the named SQL definition in columns, types and rows."""
    actual = result.toArrow()
    expected = run_sql(data_dir, f"-- uses: {name}\nFROM {name}")
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    data_types = [
        getattr(data_type, "value_type", data_type) for data_type in table.schema.types
    ]
    return list(zip(table.column_names, map(str, data_types)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]
