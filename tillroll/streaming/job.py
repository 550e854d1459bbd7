"""Base classes for streaming jobs.

Orders can arrive weeks late and must not be dropped, so no job sets a watermark. Instead, each
result depends only on the rows seen so far, regardless of batch boundaries or arrival order. A job
keeps its tables and checkpoint under one base path and writes each micro-batch under its batch ID.
This makes writes idempotent: a batch replayed after a restart reads the same prior state and is
written only once.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import is_local
from tillroll.sources.batch_tables import AppendTable
from tillroll.sources.folders import join_path, scratch_scope

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables from one or more input streams."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches go to `store` (default: the input)."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        `every` is the trigger interval, such as "1 minute". If it is omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._store_batch)
        )
        with _state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def path(self, table_name: str) -> str:
        """Return the path of the given table under the job's base path."""
        return join_path(self.folder, table_name)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


class StatefulJob(StreamJob):
    """Base class for jobs that use Spark's state store and write to a single `table`."""

    table: AppendTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.is_finished(batch_id):
            # The batch is already written, but the state store only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    # State never expires, so keep it on disk in RocksDB rather than on the JVM heap.
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each shuffle partition opens its own state store; the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
