"""Key-sorted Parquet files and pushdown filters for page-level data skipping."""

from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillroll.operators.sizing import is_small

_PAGE_ROWS = 1024
# Above this many keys a lookup would read most pages anyway, so no range filter is built.
_MAX_KEYS = 100_000
_MAX_RANGES = 32


def build_sorted_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that sorts by `key` and writes small Parquet pages with min/max statistics."""
    if not is_small(df):
        # Salt with a row hash to spread a hot key across several files.
        df = df.repartitionByRange(key, F.hash(*df.columns))
    return df.sortWithinPartitions(key).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )


def build_key_range_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that matches a superset of the keys in `lookup_df`.

    The predicate is a union of a few ranges, split at the largest gaps between the keys.
    """
    key_values = lookup_df.select(key).limit(_MAX_KEYS + 1).toArrow()[key]
    if len(key_values) > _MAX_KEYS:
        return F.lit(True)
    predicate = F.isnull(key) if key_values.null_count else F.lit(False)
    if keys := sorted(key_values.unique().drop_null().to_pylist()):
        indices_by_gap = sorted(
            range(1, len(keys)),
            key=lambda i: _key_to_ordinal(keys[i - 1]) - _key_to_ordinal(keys[i]),
        )
        boundaries = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(keys)]
        for start, end in zip(boundaries, boundaries[1:]):
            predicate |= F.col(key).between(keys[start], keys[end - 1])
    return predicate


def _key_to_ordinal(key: Any) -> Any:
    """Map a key to an order-preserving value that supports subtraction."""
    if isinstance(key, str):
        return int.from_bytes(key.encode()[:32].ljust(32, b"\0"), "big")
    return key
