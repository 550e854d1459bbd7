"""Vectorised hashing and keyed permutations that are deterministic across tasks."""

import numpy as np
import xxhash

_FEISTEL_ROUNDS = 8
_SHORT_SEGMENT_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijection on 64-bit integers with full avalanche."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each segment of a byte array.

    Short segments are hashed in vectorised passes, 8 bytes at a time.
    """
    words64 = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = splitmix64(
        hashes ^ words64[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SEGMENT_BYTES, 8):
        masks = _BYTE_PREFIX_MASKS.take(lengths[pending] - offset, mode="clip")
        hashes[pending] = splitmix64(
            hashes[pending] ^ words64[starts[pending] + offset] & masks
        )
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def permute(
    indices: np.ndarray, size: int | np.ndarray, key: int | np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by `key`.

    A Feistel network permutes the range up to the next power of four and is reapplied to any
    out-of-range result (cycle-walking; Black and Rogaway, 2002). No lookup table is built, so the
    cost does not grow with `size`. `size` and `key` may be scalars or per-index arrays.
    """
    positions = np.array(indices, np.uint64)
    sizes = np.broadcast_to(size, positions.shape).astype(np.uint64)
    if (positions >= sizes).any():
        raise ValueError("Only numbers from 0 to size - 1 can be permuted")
    keys = splitmix64(np.broadcast_to(key, positions.shape))
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        positions[pending] = _feistel(
            positions[pending], half_bits[pending], keys[pending]
        )
        pending = pending[positions[pending] >= sizes[pending]]
    return positions.astype(np.int64)


def _feistel(values: np.ndarray, half_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mask = (np.uint64(1) << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for round_index in range(_FEISTEL_ROUNDS):
        left, right = right, left ^ (
            splitmix64(right ^ splitmix64(keys + round_index)) & mask
        )
    return (left << half_bits) | right
