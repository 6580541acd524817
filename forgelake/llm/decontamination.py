"""Detect benchmark contamination in documents with approximate word-level matching.

An item with an edit budget of k words is split into k + 1 segments (pieces), so any occurrence contains at least
one of them unchanged. Only the windows around these exact hits are verified, with the bit-parallel edit distance of
Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). No occurrence within the budget is missed.

A partial copy also leaks an item, so all overlapping passages (fixed-length word n-grams) are indexed as well. An
exact passage match counts regardless of how much of the item is missing.

Text shared by many items, such as a common prompt, is a *template*. It does not identify any one item, so passages
that are mostly template are ignored, and segments are taken from an item's non-template words if it has enough.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    exists,
    flatten,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from forgelake.llm.arrays import (
    GOLDEN_GAMMA,
    extend_hashes,
    mix64,
    sizes_to_offsets,
    chunk_by_size,
    ranges,
)
from forgelake.llm.frames import temp_column_name
from forgelake.llm.tasks import map_texts, slice_by_bytes
from forgelake.llm.words import Words, split_words
from forgelake.sources.scratch import IterationState, materialize

MATCHES_SCHEMA = (
    "array<struct<item_id: long, distance: int, start: int, end: int, rule: string>>"
)
WITHIN_BUDGET, PASSAGE = "budget", "passage"

_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            **dict.fromkeys(["distance", "start", "end"], pa.int32()),
            "rule": pa.string(),
        }
    )
)

# Maximum number of words in a segment's lookup key. Truncation only adds false positives, which verification removes.
_KEY_WORDS = 8
_PREFILTER_BITS = 24

# The n-gram length for template detection, and the minimum segment length: shorter ones match by chance too often.
_TEMPLATE_WORDS = 5
_MIN_NON_TEMPLATE_SEGMENT_WORDS = 3

# Chunk size for expanding hits and then their surrounding words. Bounds memory usage per task.
_PORTION = 1 << 18


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 1,
    chars_per_pass: int = 32_000_000,
    column: str = "matches",
    passage_words: int = 13,
    template_items: int = 20,
) -> DataFrame:
    """Add a ``column`` that lists the benchmark ``items`` (``item_id``, ``text``) found in each document's ``text``.

    Case, punctuation and whitespace are ignored. An item matches if at most ``error_percent`` of its words would
    have to be substituted, inserted or deleted. The best match, the earliest on a tie, is reported with its edit
    ``distance`` and its ``start`` and ``end`` offsets in code points.

    Otherwise, an item matches if ``passage_words`` or more of its consecutive words appear verbatim. The best such
    match is reported; its ``distance`` is measured against the whole item, so it includes the missing words.
    Most words of the passage must lie outside any template shared by ``template_items`` distinct items. A
    match's ``rule`` records which rule produced it: ``budget`` or ``passage``.

    The items are indexed and broadcast, and the documents are not shuffled. A benchmark with more than
    ``chars_per_pass`` characters is partitioned, and takes one pass over the documents per partition.

    Null and empty texts match nothing. A short item has a zero edit budget and must match exactly; items with fewer
    than ``min_words`` words, by default only those with no words, are skipped. Items are deduplicated, and an
    item's id may be null. Each document is searched in full and independently, and no row is dropped; if there are
    no items, its list is empty.
    """
    if not 0 <= error_percent < 100 or min_words < 1 or passage_words < 1:
        raise ValueError(
            "error_percent must be from 0 to 99, and min_words and passage_words positive"
        )
    items = (
        items.select(col("item_id").cast("long").alias("item_id"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    num_passes = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0) / chars_per_pass
        ),
    )
    partition_id = pmod(xxhash64("item_id", "text"), lit(num_passes))
    result_df = documents.withColumn(column, array().cast(MATCHES_SCHEMA))
    state = IterationState()
    for pass_idx in range(num_passes):
        pass_items = items.filter(partition_id == pass_idx).toArrow()
        index = SegmentIndex(
            pass_items, error_percent, min_words, passage_words, template_items
        )
        result_df = state.save(result_df) if pass_idx else result_df
        result_df = result_df.withColumn(
            column,
            sort_array(concat(column, _find_matches(documents.sparkSession, index))),
        )
    return result_df


def decontaminate(documents: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Drop documents that ``find_contamination`` matches with these options, and return the rest unchanged."""
    matches_col = temp_column_name(documents)
    return (
        find_contamination(documents, items, column=matches_col, **options)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


def drop_residual_contamination(
    documents: DataFrame,
    originals: DataFrame,
    items: DataFrame,
    min_chars: int = 16,
    **options: int,
) -> DataFrame:
    """Drop documents that still contain part of a match from their original text, and return the rest unchanged.

    Deleting lines can shrink a match below the detection threshold, so the ``originals`` are searched instead. A
    document is dropped if it still contains a line of at least ``min_chars`` characters from a match with the same
    ``doc_id``. Rows with a null id or text, or without an original, are kept.
    """

    def get_match_lines(match: Column) -> Column:
        return split(
            substring("text", match["start"] + 1, match["end"] - match["start"]), "\n"
        )

    matches_df = find_contamination(
        originals.select("doc_id", "text"), items, **options
    )
    match_col = temp_column_name(documents)
    lines = F.filter(
        flatten(transform("matches", get_match_lines)),
        lambda line: F.length(line) >= min_chars,
    )
    lines_df = matches_df.filter(size("matches") > 0).select(
        struct("doc_id", lines.alias("lines")).alias(match_col)
    )
    has_residual = exists(col(match_col)["lines"], lambda line: contains("text", line))
    return documents.join(
        materialize(lines_df),
        (col("doc_id") == col(match_col)["doc_id"]) & has_residual,
        "left_anti",
    )


class SegmentIndex:
    """Search index over benchmark items, holding their words and their segments and passages sorted by hash."""

    def __init__(
        self,
        items: pa.Table,
        error_percent: int,
        min_words: int = 1,
        passage_words: int = 13,
        template_items: int = 20,
    ):
        texts = items["text"].combine_chunks()
        chunks = [
            split_words(texts[rows], verbatim=False) for rows in slice_by_bytes(texts)
        ]
        self._ids = items["item_id"].to_pylist()
        self._words = np.concatenate([chunk.hashes for chunk in chunks])
        self._sizes = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        self._offsets = sizes_to_offsets(self._sizes)
        self._budgets = self._sizes * error_percent // 100
        self._vocabularies = np.unique(
            _item_word_keys(
                np.repeat(np.arange(len(self._ids)), self._sizes), self._words
            )
        )
        is_non_template = ~self._template_words(template_items)
        self._pieces, self._owners, self._starts = self._index_pieces(
            min_words, is_non_template
        )
        self._passage_words = passage_words
        self._passages, self._passage_owners = self._index_passages(
            min_words, is_non_template
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, verbatim=False)
        matches_by_row = [{} for _ in range(len(texts))]
        self._verify(
            words, self._windows(words), self._budgets, WITHIN_BUDGET, matches_by_row
        )
        passage_windows = [
            (row, item, *span)
            for row, item, *span in self._quotes(words)
            if item not in matches_by_row[row]
        ]
        self._verify(
            words,
            passage_windows,
            self._sizes - self._passage_words,
            PASSAGE,
            matches_by_row,
        )
        return pa.array(
            [list(matches.values()) for matches in matches_by_row], _MATCHES_ARROW_TYPE
        )

    def _runs(
        self, length: int, min_words: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start and item index of each ``length``-word n-gram in items of ``min_words`` or more."""
        counts = np.where(
            self._sizes >= max(min_words, length), self._sizes - length + 1, 0
        )
        starts = ranges(self._offsets[:-1], counts)
        item_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return _ngram_hashes(self._words, length)[starts], starts, item_indices

    def _template_words(self, template_items: int) -> np.ndarray:
        """Whether each word lies in a run that so many items hold. Items with the same words count as one."""
        keys, starts, item_indices = self._runs(_TEMPLATE_WORDS)
        fingerprints = np.zeros(len(self._ids), np.uint64)
        np.add.at(fingerprints, item_indices, mix64(keys))
        _, unique_indices = np.unique(
            extend_hashes(keys, fingerprints[item_indices]), return_index=True
        )
        distinct_keys, item_counts = np.unique(keys[unique_indices], return_counts=True)
        template_starts = starts[
            np.isin(keys, distinct_keys[item_counts >= template_items])
        ]
        is_template = np.zeros(len(self._words), bool)
        is_template[template_starts[:, None] + np.arange(_TEMPLATE_WORDS)] = True
        return is_template

    def _index_pieces(
        self, min_words: int, is_non_template: np.ndarray
    ) -> tuple["_SortedKeys", np.ndarray, np.ndarray]:
        """Return each segment's hash, item index and offset in the item. Segments must be disjoint but can have gaps."""
        counts = np.where(self._sizes >= min_words, self._budgets + 1, 0)
        span_starts = np.zeros_like(self._sizes)
        span_lengths = self._sizes.copy()
        for item in np.flatnonzero(
            np.diff(sizes_to_offsets(~is_non_template)[self._offsets])
        ):
            item_mask = is_non_template[self._offsets[item] : self._offsets[item + 1]]
            breaks = np.concatenate(
                [[-1], np.flatnonzero(~item_mask), [len(item_mask)]]
            )
            longest = np.diff(breaks).argmax()
            if (
                span_length := breaks[longest + 1] - breaks[longest] - 1
            ) >= _MIN_NON_TEMPLATE_SEGMENT_WORDS * counts[item]:
                span_starts[item], span_lengths[item] = breaks[longest] + 1, span_length

        items = np.repeat(np.arange(len(counts)), counts)
        segment_indices = ranges(np.zeros_like(counts), counts)
        starts, ends = (
            span_starts[items]
            + (segment_indices + step) * span_lengths[items] // counts[items]
            for step in (0, 1)
        )
        lengths = np.minimum(ends - starts, _KEY_WORDS)
        global_starts = self._offsets[items] + starts
        self._key_lengths = set(lengths.tolist())
        keys = self._words[global_starts]
        for prefix_length in range(1, _KEY_WORDS):
            is_longer = lengths > prefix_length
            keys[is_longer] = extend_hashes(
                keys[is_longer], self._words[global_starts[is_longer] + prefix_length]
            )
        order = np.argsort(keys)
        return _SortedKeys(keys[order]), items[order], starts[order]

    def _index_passages(
        self, min_words: int, is_non_template: np.ndarray
    ) -> tuple["_SortedKeys", np.ndarray]:
        """Return the hashes and item indices of mostly non-template passages, deduplicated per item."""
        keys, starts, item_indices = self._runs(self._passage_words, min_words)
        prefix_sums = sizes_to_offsets(is_non_template)
        is_distinctive = (
            2 * (prefix_sums[starts + self._passage_words] - prefix_sums[starts])
            > self._passage_words
        )
        order = np.flatnonzero(is_distinctive)[
            np.argsort(keys[is_distinctive], kind="stable")
        ]
        keys = keys[order]
        item_indices = item_indices[order]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (item_indices[1:] != item_indices[:-1])
        return _SortedKeys(keys[is_first]), item_indices[is_first]

    def _verify(
        self,
        words: Words,
        windows: Iterable[Sequence[int]],
        budgets: np.ndarray,
        rule: str,
        matches_by_row: list[dict],
    ) -> None:
        """Verify candidate windows, recording the best match within budget per text and item in ``matches_by_row``."""
        for row, item, window_start, window_end in windows:
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            window = words.hashes[window_start:window_end].tolist()
            distance, end = closest_end(pattern, window)
            if distance > budgets[item]:
                continue
            char_end = int(words.ends[window_start + end - 1])
            best_match = matches_by_row[row].get(item)
            if best_match is None or (distance, char_end) < (
                best_match[1],
                best_match[3],
            ):
                _, length = closest_end(pattern[::-1], window[:end][::-1])
                matches_by_row[row][item] = (
                    self._ids[item],
                    distance,
                    int(words.starts[window_start + end - length]),
                    char_end,
                    rule,
                )

    def _quotes(self, words: Words) -> list[list[int]]:
        """Merge each item's passage hits at consecutive positions, and return their row, item and word range."""
        candidates, key_starts, counts = self._passages.find(
            _ngram_hashes(words.hashes, self._passage_words)
        )
        positions = np.repeat(candidates, counts)
        items = self._passage_owners[ranges(key_starts, counts)]
        rows = np.searchsorted(words.offsets, positions, side="right") - 1
        hits = np.column_stack([rows, items, positions])[
            np.lexsort((positions, items, rows))
        ]
        hits = hits[hits[:, 2] + self._passage_words <= words.offsets[hits[:, 0] + 1]]
        is_boundary = np.ones(len(hits) + 1, bool)
        is_boundary[1:-1] = (np.diff(hits, axis=0) != (0, 0, 1)).any(axis=1)
        return np.column_stack(
            [hits[is_boundary[:-1]], hits[is_boundary[1:], 2] + self._passage_words]
        ).tolist()

    def _windows(self, words: Words) -> Iterator[list[int]]:
        """Yield the row, item and word range of each candidate window. Overlapping ranges are merged."""
        for positions, segments in self._hits(words.hashes):
            rows = np.searchsorted(words.offsets, positions, side="right") - 1
            items = self._owners[segments]
            aligned_starts = positions - self._starts[segments]
            starts = np.maximum(
                aligned_starts - self._budgets[items], words.offsets[rows]
            )
            ends = np.minimum(
                aligned_starts + self._sizes[items] + self._budgets[items],
                words.offsets[rows + 1],
            )
            hits = np.column_stack([rows, items, starts, ends])[
                np.lexsort((aligned_starts, items, rows))
            ]
            is_boundary = np.ones(len(hits) + 1, bool)
            is_boundary[1:-1] = np.diff(hits[:, :2], axis=0).any(axis=1) | (
                hits[1:, 2] > hits[:-1, 3]
            )
            windows = np.column_stack(
                [hits[is_boundary[:-1], :3], hits[is_boundary[1:], 3]]
            )
            for chunk in chunk_by_size(windows[:, 3] - windows[:, 2], _PORTION):
                yield from self._with_enough_words(windows[chunk], words).tolist()

    def _with_enough_words(self, windows: np.ndarray, words: Words) -> np.ndarray:
        """Filter windows by word overlap, which removes most false positives.

        Ignoring order, a match must share at least the item's length minus its edit budget in words.
        """
        _, items, starts, ends = windows.T
        keys = _item_word_keys(
            np.repeat(items, ends - starts), words.hashes[ranges(starts, ends - starts)]
        )
        in_vocabulary = (
            self._vocabularies.take(self._vocabularies.searchsorted(keys), mode="clip")
            == keys
        )
        overlap_counts = np.diff(
            sizes_to_offsets(in_vocabulary)[sizes_to_offsets(ends - starts)]
        )
        return windows[overlap_counts >= self._sizes[items] - self._budgets[items]]

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and segment indices of all segment hits, in chunks."""
        hits = [np.empty((3, 0), np.int64)]
        ngrams = hashes
        for length in range(1, max(self._key_lengths, default=0) + 1):
            if length in self._key_lengths:
                hits.append(np.array(self._pieces.find(ngrams)))
            ngrams = extend_hashes(ngrams[:-1], hashes[length:])
        hits = np.hstack(hits)
        positions, key_starts, counts = hits[:, hits[0].argsort()]
        for chunk in chunk_by_size(counts, _PORTION):
            yield np.repeat(positions[chunk], counts[chunk]), ranges(
                key_starts[chunk], counts[chunk]
            )


class _SortedKeys:
    """Sorted hashes with a bitmap prefilter that skips the binary search for most absent keys."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._sieve = np.zeros(
            1 << min(_PREFILTER_BITS, len(keys).bit_length() + 6), bool
        )
        self._sieve[self._sieve_slots(keys)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, first matching key index and match count of each hash that passes the prefilter."""
        candidates = np.flatnonzero(self._sieve[self._sieve_slots(hashes)])
        low, high = (
            np.searchsorted(self._keys, hashes[candidates], side=side)
            for side in ("left", "right")
        )
        return candidates, low, high - low

    def _sieve_slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._sieve) - 1)


def closest_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and where the first one ends.

    Each column of the dynamic programming table is stored as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = best_distance = len(pattern)
    best_end = 0
    for end, symbol in enumerate(text, start=1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            if distance < best_distance:
                best_distance, best_end = distance, end
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return best_distance, best_end


def _item_word_keys(items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes + items.astype(np.uint64) * GOLDEN_GAMMA


def _ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of ``length`` words."""
    ngrams = hashes
    for prefix_length in range(1, length):
        ngrams = extend_hashes(ngrams[:-1], hashes[prefix_length:])
    return ngrams


def _find_matches(spark: SparkSession, index: SegmentIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return map_texts(
        spark, lambda texts: broadcast_index.value.search(texts), MATCHES_SCHEMA
    )
