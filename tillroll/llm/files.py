"""Direct file I/O from Spark tasks, on any shared filesystem that pyarrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillroll.sources.folders import qualify_path, glob_paths


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return an output folder's full URI. It must be new or empty, so nothing is overwritten."""
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file, then rename it, so a failed task leaves no partial file at `uri`."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f"_unfinished-{uuid.uuid4().hex}")
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        yield sink
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
