"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every word has a fixed, sparse, random index vector, and its embedding is the sum of the index vectors of its
context words across the corpus. Words are hashed to a fixed number of slots, so none is out of vocabulary and the
model's size does not depend on the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgelake.llm.arrays import GOLDEN_GAMMA, mix64
from forgelake.llm.tasks import ship_package, slice_by_bytes
from forgelake.llm.words import split_words

# The non-zero entries of an index vector.
_SIGNS = (1, -1, 1, -1)

# Partial sums are shuffled in compressed chunks of this many values, so that they can be merged in parallel.
_CHUNK_SIZE = 4096
_CHUNK_SCHEMA = "start long, sums binary"


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash slot, or a zero vector if the slot's words never had a context word."""

    vectors: np.ndarray

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        slots: int = 1 << 16,
        dimensions: int = 64,
        window: int = 2,
    ) -> Self:
        """Train word vectors on the ``text`` column, using ``window`` context words on each side.

        Tokenization preserves case and runs of symbols, since both are strong quality signals. Each task pre-aggregates
        its documents before the shuffle. The sums are integers, so the result does not depend on partitioning.
        """
        ship_package(documents.sparkSession)

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(slots * dimensions, np.int64)
            index_positions = index_vector_positions(slots, dimensions)
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    word_slots, offsets = _hash_words_to_slots(
                        batch["text"][row_slice].fill_null(""), slots
                    )
                    for centres, neighbours in _context_pairs(
                        word_slots, offsets, window
                    ):
                        vector_offsets = centres * dimensions
                        for positions, sign in zip(
                            index_positions, _SIGNS, strict=True
                        ):
                            np.add.at(
                                sums, vector_offsets + positions[neighbours], sign
                            )
            yield _to_chunks(sums)

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _to_chunks(_sum_chunks(batches, slots * dimensions))

        partial_sums = documents.select("text").mapInArrow(sum_contexts, _CHUNK_SCHEMA)
        merged = (
            partial_sums.repartition("start")
            .mapInArrow(merge_partial_sums, _CHUNK_SCHEMA)
            .toArrow()
        )
        sums = (
            _sum_chunks(merged.to_batches(), slots * dimensions)
            .reshape(slots, dimensions)
            .astype(np.float32)
        )
        return cls(sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1))

    @property
    def pooled_width(self) -> int:
        return 2 * self.vectors.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's word vector mean and standard deviation, word count, and mean occurrences per word.

        The last two are log-scaled. A text without words yields all zeros.
        """
        word_slots, offsets = _hash_words_to_slots(texts, len(self.vectors))
        means, mean_squares = np.zeros(
            (2, len(texts), self.vectors.shape[1]), np.float32
        )
        distinct_counts = np.zeros(len(texts))
        for row in np.flatnonzero(np.diff(offsets)):
            slots, counts = np.unique(
                word_slots[offsets[row] : offsets[row + 1]], return_counts=True
            )
            weights = (counts / counts.sum()).astype(np.float32)
            vectors = self.vectors.take(slots, axis=0)
            means[row], mean_squares[row], distinct_counts[row] = (
                weights @ vectors,
                weights @ np.square(vectors),
                len(slots),
            )
        stds = np.sqrt(np.maximum(mean_squares - np.square(means), 0))
        log_lengths = np.log1p(np.diff(offsets))
        return np.column_stack(
            [means, stds, log_lengths, log_lengths - np.log1p(distinct_counts)]
        ).astype(np.float32)


def index_vector_positions(slots: int, dimensions: int) -> np.ndarray:
    """Return the positions of the index vectors' non-zero entries, with shape (entries, slots)."""
    hashes = mix64(
        np.arange(1, len(_SIGNS) * slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (hashes % dimensions).astype(np.int16).reshape(len(_SIGNS), slots)


def _hash_words_to_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, verbatim=True)
    return (words.hashes % slots).view(np.int64), words.offsets


def _context_pairs(
    words: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for distance in range(1, window + 1):
        is_same_text = text_indices[distance:] == text_indices[:-distance]
        left = words[:-distance][is_same_text]
        right = words[distance:][is_same_text]
        yield left, right
        yield right, left


def _to_chunks(sums: np.ndarray) -> pa.RecordBatch:
    starts = [
        start
        for start in range(0, len(sums), _CHUNK_SIZE)
        if sums[start : start + _CHUNK_SIZE].any()
    ]
    compressed = [
        pa.compress(sums[start : start + _CHUNK_SIZE].data, "zstd", asbytes=True)
        for start in starts
    ]
    return pa.record_batch(
        {
            "start": pa.array(starts, pa.int64()),
            "sums": pa.array(compressed, pa.binary()),
        }
    )


def _sum_chunks(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    for batch in batches:
        for start, compressed in zip(
            batch["start"].to_pylist(), batch["sums"], strict=True
        ):
            chunk = sums[start : start + _CHUNK_SIZE]
            chunk += np.frombuffer(
                pa.decompress(compressed.as_buffer(), chunk.nbytes, "zstd"), np.int64
            )
    return sums
