"""Path and scratch directory helpers for storage shared by all executors.

Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss. They
are stored in a randomly named scratch directory created by this module, which never deletes
anything outside that directory.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local

_RUN_ID = uuid.uuid4().hex
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def join_path(directory: str, *segments: str) -> str:
    """Join path segments onto `directory`, which may be a local path or a URI."""
    return "/".join([str(directory).rstrip("/"), *segments])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, creating a temporary one for a local session if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a new output path on shared storage."""
    return str(
        out_dir
        or join_path(get_checkpoint_dir(spark), "tillroll-output", uuid.uuid4().hex)
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and, unlike caching, gives the planner accurate size statistics and
    allows column pruning downstream. The table exists until the enclosing `scratch_scope` or the
    application ends. `compression` overrides the session's Parquet codec.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession), compression)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_fn(), path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the current scratch scope or the application."""
    return join_path(_get_scratch_dir(spark), uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Required for long-running jobs."""
    scratch_dir = new_scratch_path(spark)
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        filesystem, path = _get_fs_and_path(spark, scratch_dir)
        filesystem.delete(path, True)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under `directory` that match a glob pattern."""
    filesystem, path = _get_fs_and_path(spark, join_path(directory, pattern))
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and root Spark would resolve it to."""
    filesystem, path = _get_fs_and_path(spark, str(location))
    return filesystem.makeQualified(path).toString()


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> str:
    if scoped_dir := _scratch_scope.get():
        return scoped_dir
    scratch_dir = join_path(get_checkpoint_dir(spark), f"tillroll-scratch-{_RUN_ID}")
    filesystem, path = _get_fs_and_path(spark, scratch_dir)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
    return scratch_dir


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
