"""Write token ids as pre-shuffled binary shards that a trainer reads sequentially.

Each document is tokenized and terminated with an EOS token, then the tokens are packed into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a global slot, and each
slot range is stored as one file of little-endian ids with a fixed stride. A trainer therefore only
needs to checkpoint a slot number, and can resume from it with a single seek.

    manifest.json       shard layout; written last, so it also acts as the success marker
    shard-00000000.bin  sequences for the first `shard_sequences` slots, and so on
    index.parquet       document ids and checksum for each slot

Text is tokenized only once, and the tokens go through a single shuffle in compressed form.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import as_bytes, lengths_to_offsets, iter_text_slices
from tillroll.llm.files import create_file, open_file, require_empty_folder
from tillroll.llm.hashing import permute
from tillroll.llm.vocabularies import load_tokenizer
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import materialize, scratch_scope

# Bytes of text per token run: large enough to compress well, small enough to scan many at once.
_RUN_BYTES = 2**16
_ID_LIST_TYPE = pa.list_(pa.int64())
_RUN_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_ids": _ID_LIST_TYPE,
        "doc_offsets": _ID_LIST_TYPE,
        "tokens": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "start": pa.int64(),
        "doc_ids": _ID_LIST_TYPE,
        "tokens": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot", "sequence", "shard", "byte_offset", "n_tokens", "crc32"], pa.int64()
    )
    | {"doc_ids": _ID_LIST_TYPE}
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. The last sequence is padded with EOS tokens."""

    token_count: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    seed: int

    @property
    def sequence_count(self) -> int:
        return -(-self.token_count // self.sequence_length)

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    sequence_length: int = 4096,
    shard_sequences: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `docs`, write the shards to a new or empty `folder`, and return the index.

    The index has one row per `slot`, with the pre-shuffle `sequence` number, `shard`,
    `byte_offset`, `n_tokens` (excluding padding), `crc32` checksum and ordered `doc_ids`.

    Documents are packed in input order; sort `docs` first if the output must not depend on that
    order. Long documents span multiple sequences. Null or empty text produces only an EOS token.
    All rows are packed, including duplicates and rows with a null id. Extra columns are ignored.
    Empty input produces a manifest and no shards.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("sequence_length and shard_sequences must be positive")
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    tokenizer = load_tokenizer(tokenizer_path)
    dtype = "<u2" if tokenizer.id_count <= 2**16 else "<u4"
    with scratch_scope(spark):
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        tokenize = partial(_tokenize, tokenizer_path, dtype)
        runs = materialize(texts.mapInArrow(tokenize, from_arrow_schema(_RUN_SCHEMA)))
        # Collects only one token count per input partition.
        token_counts = dict(sorted(runs.groupBy("part").sum("length").collect()))
        *starts, total = lengths_to_offsets(
            np.array(list(token_counts.values()))
        ).tolist()
        layout = ShardLayout(
            total, sequence_length, shard_sequences, dtype, tokenizer.end_id, seed
        )
        split_runs = partial(
            _split_into_segments, layout, dict(zip(token_counts, starts))
        )
        segments = _partition_by_slot_range(
            runs.mapInArrow(split_runs, from_arrow_schema(_SEGMENT_SCHEMA)), layout
        )
        index = segments.mapInArrow(
            partial(_write_shards, folder, layout), from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{folder}/index.parquet")
    with create_file(f"{folder}/manifest.json") as sink:
        sink.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(index.schema).parquet(f"{folder}/index.parquet")


def read_layout(folder: str) -> ShardLayout:
    """Read the shard layout from the manifest of a completed `write_token_shards` output."""
    with open_file(f"{folder}/manifest.json") as source:
        return ShardLayout(**json.loads(source.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`."""
    layout = read_layout(folder)
    for shard in range(first_slot // layout.shard_sequences, layout.shard_count):
        with open_file(_shard_path(folder, shard)) as source:
            source.seek(
                max(0, first_slot - shard * layout.shard_sequences) * layout.stride
            )
            while content := source.read(layout.stride):
                yield np.frombuffer(content, layout.dtype)


def _tokenize(
    tokenizer_path: str, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize whole documents into runs. `start` is the token offset in the input partition."""
    tokenizer, compressor, start = None, zstandard.ZstdCompressor(), 0
    for batch in batches:
        tokenizer = tokenizer or load_tokenizer(tokenizer_path)
        runs = []
        for row_slice in iter_text_slices(batch["text"], _RUN_BYTES):
            texts = as_bytes(batch["text"][row_slice]).to_pylist()
            encoded_docs = [
                np.asarray(tokenizer.encode(text.decode(errors="replace")))
                for text in texts
            ]
            offsets = lengths_to_offsets(
                np.array([len(token_ids) + 1 for token_ids in encoded_docs])
            )
            tokens = np.full(offsets[-1], tokenizer.end_id, dtype)
            for offset, token_ids in zip(offsets, encoded_docs):
                tokens[offset : offset + len(token_ids)] = token_ids
            runs.append(
                {
                    "part": TaskContext.get().partitionId(),
                    "start": start,
                    "length": len(tokens),
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "doc_offsets": offsets,
                    "tokens": compressor.compress(tokens.tobytes()),
                }
            )
            start += len(tokens)
        yield pa.RecordBatch.from_pylist(runs, _RUN_SCHEMA)


def _split_into_segments(
    layout: ShardLayout, part_starts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split runs at sequence boundaries and assign each segment to its sequence's slot."""
    compressor = zstandard.ZstdCompressor()
    decompressor = zstandard.ZstdDecompressor()
    seq_len = layout.sequence_length
    for runs in _iter_row_chunks(batches):
        starts, doc_ids, contents = [], [], []
        for run in runs:
            run_start = part_starts[run["part"]] + run["start"]
            tokens = np.frombuffer(decompressor.decompress(run["tokens"]), layout.dtype)
            bounds = np.r_[
                0, seq_len - run_start % seq_len : len(tokens) : seq_len, len(tokens)
            ]
            doc_starts = np.searchsorted(run["doc_offsets"], bounds[:-1], "right") - 1
            doc_ends = np.searchsorted(run["doc_offsets"], bounds[1:])
            starts += (run_start + bounds[:-1]).tolist()
            doc_ids += [
                run["doc_ids"][doc_slice]
                for doc_slice in map(slice, doc_starts, doc_ends)
            ]
            contents += [
                compressor.compress(segment.tobytes())
                for segment in np.split(tokens, bounds[1:-1])
            ]
        slots = permute(np.array(starts) // seq_len, layout.sequence_count, layout.seed)
        yield pa.record_batch(
            [slots, starts, doc_ids, contents], schema=_SEGMENT_SCHEMA
        )


def _partition_by_slot_range(segments: DataFrame, layout: ShardLayout) -> DataFrame:
    """Range-partition on shard boundaries. Slots are dense, so balancing needs no sampling."""
    shard_count = max(1, layout.shard_count)
    num_partitions = min(shard_count, get_shuffle_partitions(segments.sparkSession))
    partition_id = F.expr(
        f"int(slot div {layout.shard_sequences} * {num_partitions} div {shard_count})"
    )
    return segments.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "slot", "start"
    )


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted segments into shard files. Idempotent: a retry writes identical bytes."""
    decompressor = zstandard.ZstdDecompressor()
    eos_bytes = np.array(layout.end_id, layout.dtype).tobytes()
    segments = (segment for chunk in _iter_row_chunks(batches) for segment in chunk)
    for shard, shard_group in groupby(
        segments, lambda segment: segment["slot"] // layout.shard_sequences
    ):
        index_rows = []
        with create_file(_shard_path(folder, shard)) as sink:
            for slot, slot_group in groupby(shard_group, itemgetter("slot")):
                slot_segments = list(slot_group)
                content = b"".join(
                    decompressor.decompress(segment["tokens"])
                    for segment in slot_segments
                )
                n_tokens = len(content) // len(eos_bytes)
                content += eos_bytes * (layout.sequence_length - n_tokens)
                sink.write(content)
                index_rows.append(
                    {
                        "slot": slot,
                        "sequence": slot_segments[0]["start"] // layout.sequence_length,
                        "shard": shard,
                        "byte_offset": len(index_rows) * layout.stride,
                        "n_tokens": n_tokens,
                        "crc32": zlib.crc32(content),
                        "doc_ids": [
                            doc_id
                            for segment in slot_segments
                            for doc_id in segment["doc_ids"]
                        ],
                    }
                )
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["tokens"], 2**22):
            yield batch[row_slice].to_pylist()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"
