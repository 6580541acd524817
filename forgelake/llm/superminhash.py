"""Vectorized shingling and SuperMinHash signatures for batches of texts.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017). Each element has
its own random permutation of the signature slots, and its hash value for a slot is that slot's rank in the permutation
plus a random fraction. An element that is the minimum in one slot is therefore less likely to be the minimum in
another, which reduces the variance.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelake.llm.arrays import (
    GOLDEN_GAMMA,
    extend_hashes,
    hash_strings,
    mix64,
    sizes_to_offsets,
    ranges,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 40

_FRACTION_MASK = np.uint64((1 << FRACTION_BITS) - 1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the offsets of the sets.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with at least one word but
    fewer than ``shingle_words`` produces a single shingle.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    word_indices = np.flatnonzero(pc.binary_length(parts.values))
    word_hashes = hash_strings(parts.values)[word_indices]
    word_offsets = np.searchsorted(word_indices, parts.offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = ranges(word_offsets[:-1], shingle_counts)
    n_words = np.repeat(word_counts, shingle_counts)
    shingles = word_hashes[starts]
    for i in range(1, shingle_words):
        shingles = np.where(
            n_words > i,
            extend_hashes(shingles, word_hashes.take(starts + i, mode="clip")),
            shingles,
        )

    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute one signature row of minimum hash values per set. An empty set has ``EMPTY_SLOT`` in every slot.

    Elements are processed one rank at a time. A set is finished once all its slots are filled, since later ranks
    can only produce larger values.
    """
    minima = np.full((len(offsets) - 1, n_slots), EMPTY_SLOT)
    set_ids = np.repeat(np.arange(len(minima)), np.diff(offsets))
    seeds = np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    is_active = np.diff(offsets) > 0
    permutations = starts = None
    for rank in range(n_slots):
        hashes = mix64(elements + seeds[rank])
        slots = rank + (
            (hashes >> FRACTION_BITS).view(np.int64) * (n_slots - rank)
            >> (64 - FRACTION_BITS)
        )
        if rank:
            # One Fisher-Yates step: take the slot at a random index and replace it with the slot at index ``rank``.
            swap_indices = starts + slots
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[starts + rank]
        np.minimum.at(
            minima.ravel(),
            set_ids * n_slots + slots,
            (hashes & _FRACTION_MASK) + np.uint64(rank << FRACTION_BITS),
        )

        active_sets = np.flatnonzero(is_active)
        is_active[active_sets] = minima[active_sets].max(axis=1) == EMPTY_SLOT
        active_mask = is_active[set_ids]
        elements = elements[active_mask]
        set_ids = set_ids[active_mask]
        if not len(elements):
            break
        if rank:
            starts = starts[active_mask]
        else:
            # Large sets have finished by now, so permutations are only allocated for the elements of small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
            )
            starts = np.arange(len(elements)) * n_slots
            permutations[starts + slots[active_mask]] = 0
    return minima


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per band of each signature. Different bands share a key only by hash collision."""
    n_rows, n_slots = signatures.shape
    slot_hashes = mix64(signatures + np.arange(n_slots, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        slot_hashes.reshape(n_rows, n_bands, n_slots // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
