"""Union-find clustering of similar sets within a single task."""

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import sizes_to_offsets, ranges


class UnionFind:
    """Disjoint-set forest over ``range(size)``, where the root of each tree is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node, applying path compression to the given nodes."""
        roots = self._parents[nodes]
        while not np.array_equal(parents := self._parents[roots], roots):
            roots = parents
        self._parents[nodes] = roots
        return roots

    def unite(self, nodes: np.ndarray) -> None:
        roots = self.find(nodes)
        self._parents[roots] = roots.min()


def cluster_similar_sets(
    labels: np.ndarray, elements: np.ndarray, offsets: np.ndarray, min_percent: int
) -> tuple[pa.Array, pa.Array]:
    """Cluster sets with a Jaccard similarity of at least ``min_percent``. Return the non-root labels and their roots.

    A cluster's root is the label that appears first. Sets with the same label start in the same cluster. Sets already
    in the same cluster are never compared, so a group of duplicates costs one comparison per member. Sets that share
    too few elements with the union of all other sets are pruned before comparison.
    """
    encoded = pa.array(labels).dictionary_encode()
    unique_labels = encoded.dictionary
    label_ids = encoded.indices.to_numpy()
    _, codes, element_counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(element_counts[codes] > 1)
    codes = codes[shared_indices]
    sizes = np.diff(offsets)
    starts = np.searchsorted(shared_indices, offsets)
    shared_sizes = np.diff(starts)

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[row] + sizes[candidates] - overlap)

    union_find = UnionFind(len(unique_labels))
    in_row = np.zeros(len(element_counts), np.int32)
    pending = np.flatnonzero((100 * shared_sizes >= min_percent * sizes) & (sizes > 0))
    while len(pending) > 1:
        roots = union_find.find(label_ids[pending])
        row, candidates, pending = pending[0], pending[roots != roots[0]], pending[1:]
        if not len(candidates):
            break
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_sizes[row], shared_sizes[candidates]), row, candidates
            )
        ]
        if len(candidates):
            row_codes = codes[starts[row] : starts[row + 1]]
            in_row[row_codes] = 1
            hits = in_row[codes[ranges(starts[candidates], shared_sizes[candidates])]]
            in_row[row_codes] = 0
            similar = candidates[
                meets_threshold(
                    np.add.reduceat(
                        hits, sizes_to_offsets(shared_sizes[candidates])[:-1]
                    ),
                    row,
                    candidates,
                )
            ]
            union_find.unite(label_ids[np.append(similar, row)])
    roots = union_find.find(np.arange(len(unique_labels)))
    non_roots = np.flatnonzero(roots != np.arange(len(unique_labels)))
    return unique_labels.take(non_roots), unique_labels.take(roots[non_roots])
