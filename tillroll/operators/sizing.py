"""Size checks that decide whether a DataFrame can be broadcast or processed in a single task."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.sources.folders import materialize


@dataclass(frozen=True)
class ConfigLimit:
    """A limit with a default value, overridable through the Spark config key `setting`."""

    setting: str
    default: int

    def of(self, rows: DataFrame) -> int:
        return int(rows.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum estimated on-disk size at which recomputing a table is cheaper than materializing it.
SMALL_BYTES = ConfigLimit("spark.tillroll.smallBytes", 8 * 2**20)
# Maximum estimated size to sort in a single task. Meant for reports, not full customer lists.
TINY_BYTES = ConfigLimit("spark.tillroll.tinyBytes", 32 * 2**10)
# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = ConfigLimit("spark.tillroll.broadcastBytes", 64 * 2**20)
# A broadcast uses several times its measured size in driver heap, and several can be live at once.
_BROADCAST_HEAP_FRACTION = 1 / 48
# Maximum number of rows per key for a single task.
TASK_ROWS = ConfigLimit("spark.tillroll.taskRows", 500_000)


@dataclass(frozen=True)
class Sized:
    """A DataFrame and whether it is known to be small enough to broadcast."""

    rows: DataFrame
    fits_broadcast: bool

    def named(self, *columns: str) -> "Sized":
        """Return a copy with the columns renamed."""
        return Sized(self.rows.toDF(*columns), self.fits_broadcast)


def is_small(rows: DataFrame, limit: ConfigLimit = SMALL_BYTES) -> bool:
    """Return whether the optimizer's size estimate for `rows` is within `limit`.

    The estimate reflects on-disk size, so compressed data may be much larger in memory.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= limit.of(rows)


def sized(rows: DataFrame) -> Sized:
    """Measure a DataFrame's uncompressed size, materializing it first if costly to recompute."""
    if not is_small(rows):
        return measured(rows)
    # For small inputs, aggregating in a single task is faster than an extra shuffle.
    return Sized(rows, measure_size(rows.coalesce(1)).fits_broadcast)


def measured(rows: DataFrame) -> Sized:
    """Materialize a DataFrame for reuse and measure its uncompressed size."""
    return measure_size(materialize(rows))


def measure_size(rows: DataFrame) -> Sized:
    """Measure the uncompressed size of a DataFrame that is cheap to rescan."""
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return Sized(rows, total_bytes <= get_broadcast_threshold(rows))


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the maximum uncompressed broadcast size, in bytes, for the session of `rows`."""
    heap_bytes = rows.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(BROADCAST_BYTES.of(rows), int(heap_bytes * _BROADCAST_HEAP_FRACTION))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte slot plus any variable-length content."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    return slot_bytes
