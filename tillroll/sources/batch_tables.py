"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Each batch has its own directory and is committed once Spark writes its `_SUCCESS` marker. Committed
batches are immutable, so writes are idempotent and readers never see a partial batch. Each table
must have a single writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import equi_join
from tillroll.operators.ranking import first_per_key
from tillroll.operators.screening import filter_by_keys
from tillroll.operators.sizing import sized
from tillroll.schemas import LONG, build_schema
from tillroll.sources.folders import join_path, glob_paths
from tillroll.sources.sorted_files import build_key_range_filter, build_sorted_writer


class AppendTable:
    """An append-only table containing the rows of all committed batches.

    Set `sorted_by` to the column used for lookups. A lookup of a few values then reads only the
    Parquet pages near those values, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sorted_by = sorted_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, limited to those below `before` if given."""
        markers = glob_paths(self.spark, self.path, "batch=*/_SUCCESS")
        batch_ids = sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def is_finished(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(glob_paths(self.spark, self.path, f"batch={batch_id}/_SUCCESS"))

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, overwriting any partial output."""
        if not self.is_finished(batch_id):
            typed_df = df.select(
                [F.col(field.name).cast(field.dataType) for field in self.schema]
            )
            writer = (
                build_sorted_writer(typed_df, self.sorted_by)
                if self.sorted_by
                else typed_df.write
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(join_path(self.path, f"batch={batch_id}"), mode="overwrite")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before batch `before`.

        If `matching` is given, filter with a null-safe semi join on all of its columns.
        """
        (df,) = self._narrowed(
            [self.scan(self._current(before)).drop("batch")], matching
        )
        return df

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = build_schema(self.schema, batch=LONG)
        if not batch_ids:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols)
        batch_dirs = [
            join_path(self.path, f"batch={batch_id}") for batch_id in batch_ids
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )

    def _current(self, before: int | None) -> list[int]:
        return self.batches(before)

    def _narrowed(
        self, dfs: list[DataFrame], matching: DataFrame | None
    ) -> list[DataFrame]:
        if matching is None:
            return dfs
        lookup = sized(matching.distinct())
        join_keys = matching.columns
        range_filter = (
            build_key_range_filter(lookup.rows, self.sorted_by)
            if self.sorted_by in join_keys
            else F.lit(True)
        )
        return [
            filter_by_keys(
                df.filter(range_filter), lookup, join_keys, "left_semi", null_safe=True
            )
            for df in dfs
        ]


class SnapshotTable(AppendTable):
    """A small table in which each batch is a full snapshot. Earlier snapshots remain readable."""

    def _current(self, before: int | None) -> list[int]:
        return self.batches(before)[-1:]


class TotalsTable(SnapshotTable):
    """Running totals per key, updated with signed deltas in each batch.

    The schema consists of the key columns, a count named `rows` and any additional sums. A key is
    removed when its row count reaches zero.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Write the previous totals plus `deltas_df`, which must have the same columns."""
        totals_df = merge_totals(self.read(before=batch_id), deltas_df, self.keys)
        self.write(totals_df.filter("rows <> 0"), batch_id)


class KeyedTable(AppendTable):
    """A large merge-on-read table in which each batch upserts rows by key.

    The first batch may contain duplicate keys; later batches must have one row per key, with null
    treated as a key value. Each batch writes only its own rows, and reads merge these deltas onto
    the latest base snapshot. To keep reads cheap, the table is compacted into a new snapshot every
    `compact_every` batches, provided the deltas have at least 10% as many rows as the base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        sorted_by: str | None = None,
        compact_every: int = 32,
    ):
        super().__init__(spark, join_path(path, "batches"), schema, sorted_by)
        self.keys = list(keys)
        self.compact_every = compact_every
        self._copies = AppendTable(
            spark, join_path(path, "full_copies"), schema, sorted_by
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            base_df, *delta_dfs = self._layers(before=batch_id + 1)
            if delta_dfs and delta_dfs[0].count() * 10 >= base_df.count():
                self._copies.write(self.read(before=batch_id + 1), batch_id)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | bool = True,
    ) -> DataFrame:
        """Read the current table, or its state before batch `before`.

        `matching` filters with a null-safe semi join on all of its columns, and `where` filters by
        a predicate. Both are pushed down to every batch before the merge shuffle, so a row that
        passes them must never be replaced by one that does not.
        """
        layers = [layer.filter(F.lit(where)) for layer in self._layers(before)]
        if not layers:
            return self.scan([]).drop("batch")
        layers = self._narrowed(layers, matching)
        if len(layers) == 1:
            return layers[0]
        base_df, deltas_df = layers
        changed_keys_df = deltas_df.select(*self.keys).distinct()
        unchanged_df = filter_by_keys(
            base_df, changed_keys_df, self.keys, "left_anti", null_safe=True
        )
        return unchanged_df.union(
            first_per_key(deltas_df, self.keys, [F.desc("batch")]).drop("batch")
        )

    def merge(
        self,
        updates_df: DataFrame,
        order_by: Sequence[Column],
        batch_id: int,
        existing_df: DataFrame | None = None,
    ) -> None:
        """Upsert the updates that rank first for their key by `order_by`, among new and existing rows.

        Ties keep the existing row, so merges are idempotent and order-independent. Pass
        `existing_df` if the stored rows to compare against have already been read or filtered.
        """
        if existing_df is None:
            existing_df = self.read(batch_id, updates_df.select(*self.keys))
        combined_df = existing_df.withColumn("_new", F.lit(False)).union(
            updates_df.select(*self.schema.names, F.lit(True))
        )
        self.write(
            first_per_key(combined_df, self.keys, [*order_by, "_new"]).filter("_new"),
            batch_id,
        )

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add signed deltas to the rows with matching keys, for tables that store sums."""
        existing_df = self.read(batch_id, deltas_df.select(*self.keys))
        self.write(
            merge_totals(existing_df, deltas_df.select(self.schema.names), self.keys),
            batch_id,
        )

    def changes(self, batch_id: int, existing_df: DataFrame | None = None) -> DataFrame:
        """Return a committed batch's changelog: new rows with `sign` 1 and replaced rows with -1.

        Pass the `existing_df` used for the batch's merge to avoid rescanning the table.
        """
        added_df = self.scan([batch_id]).drop("batch")
        keys_df = added_df.select(*self.keys)
        if existing_df is None:
            removed_df = self.read(batch_id, keys_df)
        else:
            removed_df = equi_join(
                existing_df, keys_df, self.keys, "left_semi", null_safe=True
            )
        return added_df.withColumn("sign", F.lit(1)).union(
            removed_df.withColumn("sign", F.lit(-1))
        )

    def _layers(self, before: int | None) -> list[DataFrame]:
        """Return the latest base snapshot, if any, followed by the later delta batches, if any."""
        batch_ids = self.batches(before)
        snapshot_ids = self._copies.batches(before)
        if not (base_ids := snapshot_ids[-1:] or batch_ids[:1]):
            return []
        base_df = (self._copies if snapshot_ids else self).scan(base_ids).drop("batch")
        delta_ids = [batch_id for batch_id in batch_ids if batch_id > base_ids[0]]
        return [base_df, self.scan(delta_ids)] if delta_ids else [base_df]


def merge_totals(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add signed deltas to the totals, summing each non-key column per key."""
    sums = [F.sum(name).alias(name) for name in totals_df.columns if name not in keys]
    return totals_df.unionByName(deltas_df).groupBy(*keys).agg(*sums)
