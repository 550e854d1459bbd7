"""Helpers for tasks that process Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.hashing import hash_segments

# Bytes of text per slice. Intermediate arrays are about 20x larger and should fit in CPU cache.
SLICE_BYTES = 2**18


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split the rows into slices that exceed `slice_bytes` by less than their last text's size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, start_indices = np.unique(
        (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
    )
    bounds = [*start_indices.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `kernel`, which returns one value per text, to the `text` column slice by slice."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply, result_type)(F.col("text"))


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast the texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a byte array in a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize equal-length integer columns, compressing each column's byte planes separately."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        8 * sum(map(len, columns))
    )
    chunks = []
    for column in columns:
        for plane in column.astype("<u8").view(np.uint8).reshape(-1, 8).T:
            chunks.append(compressor.compress(np.ascontiguousarray(plane)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(payload: bytes, column_count: int) -> np.ndarray:
    """Deserialize the output of `pack_columns` into an array with one row per column."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8)
    planes = planes.reshape(column_count, 8, len(planes) // (8 * column_count))
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[:, :, 0]


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words on ASCII whitespace."""

    data: np.ndarray  # Concatenated bytes of the texts, each followed by a line feed.
    text_offsets: np.ndarray  # Start offset of each text in `data`.
    starts: np.ndarray  # Start offset of each word in `data`.
    ends: np.ndarray
    in_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        encoded = as_bytes(texts)
        data = np.frombuffer(b"\n".join([*encoded.to_pylist(), b""]), np.uint8)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        return cls(data, text_offsets, starts, ends, in_word)

    def values(self) -> pa.Array:
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_segments(self.data, self.starts, self.ends)

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)
