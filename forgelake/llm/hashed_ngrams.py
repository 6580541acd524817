"""Compute the CRC-32 of every word n-gram in a batch of texts, without concatenating the words.

A CRC is linear: the CRC of two concatenated strings is the first one's CRC, shifted by as many zero bytes as the
second has bytes, XORed with the second one's CRC. So only distinct words are hashed, and each longer n-gram takes
four table lookups.
"""

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelake.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

# Words consist of digits, a-z and non-ASCII bytes. This table lowercases A-Z and maps all other bytes to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def ngram_checksums(
    texts: pa.Array, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_words``, yield the CRCs of the space-joined n-grams and each text's offset into them."""
    words, offsets = _words(texts)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = words.indices.to_numpy()
    word_crcs = np.fromiter(map(crc32, vocabulary), np.uint32, len(vocabulary))
    sizes, size_indices = np.unique(
        pc.binary_length(words.dictionary).to_numpy(), return_inverse=True
    )
    space_crcs = np.full(len(vocabulary), crc32(b" "), np.uint32)
    space_prefixed_crcs = (_shift_crcs(space_crcs, sizes, size_indices) ^ word_crcs)[
        word_ids
    ]
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_ids)
    )
    ngram_crcs = word_crcs[word_ids]
    size_indices = size_indices[word_ids]
    yield ngram_crcs, offsets
    for prefix_length in range(1, max_words):
        ngram_crcs = (
            _shift_crcs(ngram_crcs[:-1], sizes + 1, size_indices[prefix_length:])
            ^ space_prefixed_crcs[prefix_length:]
        )
        yield ngram_crcs[
            remaining_words[: len(ngram_crcs)] > prefix_length
        ], sizes_to_offsets(np.maximum(np.diff(offsets) - prefix_length, 0))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data = np.frombuffer(
        flatten_bytes(texts).tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    in_word = data != ord(" ")
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_spans = np.flatnonzero(in_word[boundaries[:-1]])
    return to_binary_array(data, boundaries).take(
        word_spans
    ).dictionary_encode(), boundaries[word_spans].searchsorted(text_offsets)


def _shift_crcs(
    checksums: np.ndarray, sizes: np.ndarray, size_indices: np.ndarray
) -> np.ndarray:
    """Shift each ``checksums[i]`` by ``sizes[size_indices[i]]`` zero bytes."""
    tables = np.array(
        [_crc_shift_tables(size) for size in sizes.tolist()], np.uint32
    ).reshape(-1, 4, 256)
    shifted = np.zeros(len(checksums), np.uint32)
    table_offsets = size_indices * 256
    for byte_idx in range(4):
        shifted ^= tables[:, byte_idx].take(
            table_offsets + (checksums >> 8 * byte_idx & 0xFF)
        )
    return shifted


@lru_cache(maxsize=1024)
def _crc_shift_tables(size: int) -> np.ndarray:
    """Build four lookup tables, one per checksum byte, for shifting a CRC by ``size`` zero bytes."""
    zeros = bytes(size)
    bit_contributions = np.array(
        [crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ np.uint32(crc32(zeros))
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32) & 1
    )
    return np.bitwise_xor.reduce(bit_contributions.reshape(4, 1, 8) * has_bit, axis=2)
