"""Write web pages to Zstandard-compressed WARC archives and read them back as a DataFrame.

Each task streams its own files on shared storage, so there is no limit on archive size or count.
Only digests are shuffled to find duplicate payloads.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import iter_text_slices
from tillroll.llm.files import create_file, open_file, require_empty_folder
from tillroll.llm.warc_format import (
    Record,
    WarcError,
    build_dictionary_frame,
    format_digest,
    format_record,
    read_records,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import measured
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import materialize

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# Each archive's compression dictionary is trained on its first records.
_DICTIONARY_BYTES, _TRAINING_BYTES = 2**16, 2**21
_BATCH_BYTES, _BATCH_ROWS = 2**23, 4096


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
    capture_time: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new or empty `folder`.

    Returns a manifest with each archive's `path`, `records` and `bytes`, which is also saved under
    `_manifest`. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    highest id is stored as a response, and the rest as revisits referring to it. Null ids sort
    lowest. Rows tied for the highest id are all stored as responses with the same record id.

    Null html is written as an empty payload, and payload size is not limited. A null or empty url
    becomes `about:blank`; spaces and control characters in urls are percent-encoded. Extra columns
    are ignored. Empty input produces no archives.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = f"{(capture_time or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        digest.alias("digest"),
    )
    originals = (
        hashed_pages.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("digest").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    pages_with_original = lookup_join(
        hashed_pages, measured(originals), ["digest"]
    ).drop("digest")
    write_partition = partial(_write_archive_batches, folder, date, archive_bytes)
    manifest = pages_with_original.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/_manifest/archives")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archives committed by `write_warc`, excluding orphan files from failed tasks."""
    reader = spark.read.schema("path string, records long, bytes long")
    return reader.parquet(f"{folder}/_manifest/archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.zst` file under `folder`."""
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": True}
    return spark.read.load(str(folder), "binaryFile", **options).select("path")


def read_warc(
    archives: DataFrame, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the archives listed in the `path` column into one `RECORD_SCHEMA` row per record.

    Every record is decoded and validated, even when `payloads` is False. An invalid record fails
    the job with its path and offset; if `strict` is False, it produces a row with the path, offset
    and `error` instead. Revisits have their declared digest and no payload. Empty files produce no
    rows.
    """
    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return paths.mapInArrow(
        partial(_read_archive_batches, payloads, strict),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get `payload_bytes` and the page id as `refers_to`.

    Both stay null if `records` has no response with a matching record id and digest.
    """
    records = materialize(records)
    join_keys = ["refers_to_record", "payload_digest"]
    revisit_keys = (
        records.where("record_type = 'revisit'").select(*join_keys).distinct()
    )
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
        .join(revisit_keys.hint("merge"), join_keys, "left_semi")
    )
    resolved = lookup_join(records, measured(responses), join_keys)
    full_bytes = F.coalesce("payload_bytes", "full_bytes")
    return resolved.withColumn("payload_bytes", full_bytes).drop("full_bytes")


def _write_archive_batches(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
    )
    records = (
        _build_page_record(date, **page)
        for pages in slices
        for page in pages.to_pylist()
    )
    for file_index in count():
        if not (
            training_records := _take_records_by_size(
                records, min(_TRAINING_BYTES, archive_bytes)
            )
        ):
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.zst"
        dictionary = _train_dictionary(training_records)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        with create_file(path) as sink:
            bytes_written = (
                sink.write(build_dictionary_frame(dictionary.as_bytes()))
                if dictionary
                else 0
            )
            for record_count, record in enumerate(chain(training_records, records), 1):
                bytes_written += sink.write(compressor.compress(record))
                if bytes_written >= archive_bytes and record_count >= len(
                    training_records
                ):
                    break
        yield pa.record_batch(
            {"path": [path], "records": [record_count], "bytes": [bytes_written]}
        )


def _take_records_by_size(records: Iterable[bytes], byte_budget: int) -> list[bytes]:
    selected = []
    for record in records:
        selected.append(record)
        if (byte_budget := byte_budget - len(record)) <= 0:
            break
    return selected


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on `records`, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = format_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {target_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["X-Page-ID"] = str(page_id)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + b"\r\n\r\n"
    if original in (None, page_id):
        return format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _read_archive_batches(
    payloads: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 2**20) as source:
            for offset, record in read_records(source):
                if isinstance(record, WarcError) and strict:
                    raise WarcError(f"{path} at byte {offset}: {record}")
                rows.append(
                    {"path": path, "offset": offset} | _record_to_row(record, payloads)
                )
                buffered_bytes += len(rows[-1].get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: Record | WarcError, payloads: bool) -> dict:
    if isinstance(record, WarcError):
        return {"error": str(record)}
    headers = record.headers
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", headers.get("x-page-id", ""))
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": page_id_match and int(page_id_match[0]),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": record.digest,
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if payloads else None,
    }
