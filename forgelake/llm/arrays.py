"""Helpers for ragged NumPy arrays, stored as flat values plus offsets, and for 64-bit hashing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next element."""
    return mix64(prefix_hashes) + next_hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per string, hashing each distinct value only once."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    indexes = np.repeat(starts - offsets[:-1], sizes)
    indexes += np.arange(offsets[-1])
    return indexes


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``values`` between consecutive offsets as a zero-copy binary array."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``strings``, which must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8)
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    start, end = np.frombuffer(offsets_buffer, np.int64)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data_buffer or b"", np.uint8)[start:end]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), sizes_to_offsets(
        combined.value_lengths().to_numpy()
    )
