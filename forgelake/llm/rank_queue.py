"""Byte-pair encoding (BPE) merges, driven by a bucket queue with one bucket per merge rank.

The tokens of a batch of pre-tokens share one doubly linked list. Each bucket holds the start positions of the pairs
queued at its rank, and a hierarchical bitmap finds the lowest non-empty bucket. Deletion is lazy: entries invalidated
by an adjacent merge stay queued and are skipped when their bucket is popped. This avoids scanning a pre-token for its
best pair, so a million-byte pre-token costs no more than short pre-tokens of the same total size.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelake.llm.arrays import flatten_bytes, sizes_to_offsets, to_list_array

_WORD_BITS = 64
# The first value past the byte range, used to mark pre-token boundaries.
_BOUNDARY_SENTINEL = 256


class RankBitmap:
    """Hierarchical bitmap of integers below ``size``. Each upper level flags the non-zero words of the level below."""

    def __init__(self, size: int):
        self._levels = []
        while size > 1 or not self._levels:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def add(self, index: int) -> None:
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] |= 1 << bit

    def pop_lowest(self) -> int:
        """Remove and return the smallest value, found by following the lowest set bit down from the top level."""
        lowest = 0
        for words in reversed(self._levels):
            word = words[lowest]
            lowest = lowest * _WORD_BITS + (word & -word).bit_length() - 1
        index = lowest
        for words in self._levels:
            index //= _WORD_BITS
            words[index] &= words[index] - 1
            if words[index]:
                break
        return lowest


class RankQueue:
    """Bucket queue of positions keyed by rank. Iteration pops the lowest bucket and picks up newly pushed entries."""

    def __init__(self, size: int):
        self._size = size
        self._in_use = RankBitmap(size)
        self._buckets: dict[int, bytearray] = defaultdict(bytearray)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue positions by rank. Ranks of ``size`` or more denote unmergeable pairs and are skipped."""
        order = ranks.argsort(kind="stable")
        ranks = ranks[order]
        entries = positions[order].astype(np.int32, copy=False).data
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()][
            : len(ranks)
        ]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=False
        ):
            if rank < self._size:
                if rank not in self._buckets:
                    self._in_use.add(rank)
                self._buckets[rank] += entries[start:end]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._in_use:
            rank = self._in_use.pop_lowest()
            yield rank, np.frombuffer(self._buckets.pop(rank), np.int32).astype(np.intp)


class _MergeCandidates:
    """Index from each token to its merge partners on one side, with the rank of each merge."""

    def __init__(
        self, tokens: np.ndarray, partners: np.ndarray, ranks: np.ndarray, size: int
    ):
        order = tokens.argsort(kind="stable")
        self._offsets = sizes_to_offsets(np.bincount(tokens, minlength=size))
        self._partners = partners[order]
        self._ranks = ranks[order]
        self._size = size

    def ranks(
        self, token: int, neighbours: np.ndarray | int, buffer: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of ``token`` with each neighbour.

        ``buffer`` is scratch space indexed by token id. It must be filled with ``size`` and is restored on return.
        """
        token_slice = slice(self._offsets[token], self._offsets[token + 1])
        buffer[self._partners[token_slice]] = self._ranks[token_slice]
        merge_ranks = buffer.take(neighbours)
        buffer[self._partners[token_slice]] = self._size
        return merge_ranks


class _TokenLinkedList(NamedTuple):
    """Array-backed doubly linked list. Tokens and pair ranks are indexed by the position of their first byte."""

    tokens: np.ndarray
    pair_ranks: np.ndarray
    preceding: np.ndarray
    following: np.ndarray


class MergeTable:
    """BPE merge rules. A token's id is its rank, and two tokens merge if their concatenation is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        # Use the smallest dtype, since NumPy uses radix sort for integers of up to 16 bits.
        self._id_type = np.min_scalar_type(self.size)
        self._byte_ids = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), self.size], self._id_type
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.intp).reshape(-1, 3).T
        self._on_left = _MergeCandidates(
            right_ids, left_ids, merged_ids.astype(self._id_type), self.size
        )
        self._on_right = _MergeCandidates(
            left_ids, right_ids, merged_ids.astype(self._id_type), self.size
        )
        self._byte_pair_ranks = np.full(
            (_BOUNDARY_SENTINEL + 1, _BOUNDARY_SENTINEL + 1), self.size, self._id_type
        )
        for token, rank in ranks.items():
            if len(token) == 2:
                self._byte_pair_ranks[tuple(token)] = rank

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each byte string as token ids by repeatedly merging its lowest-ranked pair, leftmost first on ties.

        All pairs of one rank are merged in a single vectorized step. This matches sequential left-to-right merging
        unless a merge creates a lower-ranked pair, which can happen in a pruned or renumbered vocabulary. In that
        case, the pairs are merged sequentially instead.
        """
        offsets = sizes_to_offsets(pc.binary_length(pre_tokens).to_numpy())
        boundaries = offsets + np.arange(len(offsets))
        # The sentinel id ``size`` never merges. It delimits pre-tokens and replaces tokens consumed by a merge.
        symbols = np.insert(
            flatten_bytes(pre_tokens).astype(np.uint16), offsets, _BOUNDARY_SENTINEL
        )
        tokens = self._byte_ids[symbols]
        pair_ranks = self._byte_pair_ranks[symbols[:-1], symbols[1:]]
        positions = np.arange(len(tokens), dtype=np.int32)
        preceding = positions - 1
        following = positions + 1
        nodes = _TokenLinkedList(tokens, pair_ranks, preceding, following)
        queue = RankQueue(self.size)
        buffer = np.full(self.size + 1, self.size, self._id_type)
        queue.push(pair_ranks, positions[:-1])
        for rank, entries in queue:
            valid_entries = entries[pair_ranks[entries] == rank]
            if not len(valid_entries):
                continue
            valid_entries.sort()
            left_pos = _drop_overlapping_pairs(valid_entries, following)
            next_pos = following.take(following[left_pos]).astype(np.intp)
            left_ranks = self._on_left.ranks(
                rank, tokens.take(preceding[left_pos]), buffer
            )
            right_ranks = self._on_right.ranks(rank, tokens[next_pos], buffer)
            (adjacent,) = (next_pos[:-1] == left_pos[1:]).nonzero()
            self_merge_rank = (
                self._on_right.ranks(rank, rank, buffer) if len(adjacent) else self.size
            )
            if min(left_ranks.min(), right_ranks.min(), self_merge_rank) < rank:
                changed = np.unique(
                    np.fromiter(
                        self._merge_in_turn(nodes, rank, valid_entries, buffer), np.intp
                    )
                )
                queue.push(pair_ranks[changed], changed)
                continue
            if len(adjacent):
                right_ranks[adjacent], left_ranks[adjacent + 1] = (
                    self_merge_rank,
                    self.size,
                )

            right_pos = following[left_pos]
            changed = np.concatenate([preceding[left_pos], left_pos])
            new_ranks = np.concatenate([left_ranks, right_ranks])
            tokens[left_pos], following[left_pos], preceding[next_pos] = (
                rank,
                next_pos,
                left_pos,
            )
            tokens[right_pos] = pair_ranks[right_pos] = self.size
            pair_ranks[changed] = new_ranks
            queue.push(new_ranks, changed)
        (remaining,) = (tokens < self.size).nonzero()
        return to_list_array(
            tokens[remaining].astype(np.int32), remaining.searchsorted(boundaries)
        )

    def _merge_in_turn(
        self, nodes: _TokenLinkedList, rank: int, starts: np.ndarray, buffer: np.ndarray
    ) -> Iterator[int]:
        """Merge the lowest bucket's pairs sequentially from left to right, yielding the positions of the new pairs.

        A lower-ranked pair can only appear next to the most recently merged token. That token is merged until no
        such pair remains on either side, so the rest of the bucket does not need to be requeued.
        """
        tokens, pair_ranks, preceding, following = nodes
        for left_pos in starts.tolist():
            while (merged_id := int(pair_ranks[left_pos])) <= rank:
                prev_pos = preceding[left_pos]
                right_pos = following[left_pos]
                next_pos = following[right_pos]
                tokens[left_pos], following[left_pos], preceding[next_pos] = (
                    merged_id,
                    next_pos,
                    left_pos,
                )
                tokens[right_pos] = pair_ranks[right_pos] = self.size
                pair_ranks[prev_pos] = self._on_left.ranks(
                    merged_id, tokens[prev_pos], buffer
                )
                pair_ranks[left_pos] = self._on_right.ranks(
                    merged_id, tokens[next_pos], buffer
                )
                yield from (prev_pos, left_pos)
                if pair_ranks[prev_pos] <= pair_ranks[left_pos]:
                    left_pos = prev_pos


def _drop_overlapping_pairs(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (e.g. a repeated character)."""
    overlaps = following[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return starts[(indices - run_starts) % 2 == 0]
