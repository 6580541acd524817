"""Select the first k rows of a large table when k rows do not fit on a single machine.

The k-th key is found with the distributed selection of Saukas and Song, "Efficient Selection Algorithms on Distributed
Memory Computers" (1998). Each partition reports the median of its remaining keys. The median of these medians, weighted
by remaining key count, has at least a quarter of all remaining keys on either side, so each pass discards at least
that many. Selection needs no shuffle, and only the selected rows are sorted afterwards.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from forgelake.llm.frames import array_literal
from forgelake.llm.tasks import ship_package
from forgelake.sources.scratch import materialize

Key = tuple[int, ...]

BLOCK_ROWS = 4_000_000
"""Keys per block. Larger partitions report one median per block, which bounds task memory."""

FINISH_ROWS = 4096
"""Once at most this many keys remain, the search finishes by sorting and collecting them."""

# ``monotonically_increasing_id`` stores the partition id above this many low bits.
_ROW_BITS = 33
_BELOW, _EQUAL, _ABOVE = -1, 0, 1


def select_kth_key(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based), ordered by all columns, which must be non-null integers.

    Duplicate rows are allowed. The input is scanned once per pass, so it should be materialized. Raises
    ``ValueError`` if ``k`` is out of range.
    """
    ship_package(keys.sparkSession)
    medians = _block_medians(keys, None)[_ABOVE]
    if not 0 < k <= _total_size(medians):
        raise ValueError(f"there is no key number {k} among {_total_size(medians)}")
    remaining, bounds = keys, {}
    while _total_size(medians) > FINISH_ROWS:
        pivot = weighted_median(medians)
        medians_by_side = _block_medians(remaining, pivot)
        n_below = _total_size(medians_by_side[_BELOW])
        n_equal = _total_size(medians_by_side[_EQUAL])
        if n_below < k <= n_below + n_equal:
            return pivot
        side = _BELOW if k <= n_below else _ABOVE
        k -= n_below + n_equal if side == _ABOVE else 0
        medians, bounds[side] = medians_by_side[side], _pivot_predicate(
            keys.columns, pivot, side
        )
        remaining = reduce(DataFrame.where, bounds.values(), keys)
    return tuple(remaining.orderBy(*keys.columns).take(k)[-1])


def rank_first_k(df: DataFrame, key: Sequence[str], k: int) -> DataFrame:
    """Add a ``rank`` column: 1-based for the first ``k`` rows ordered by ``key``, and null for the rest.

    ``df`` should be materialized. The key columns must be integers that uniquely identify a row. Rows whose first
    key column is null are not ranked.
    """
    null_rank = lit(None).cast("long")
    if k == 0:
        return df.withColumn("rank", null_rank)
    is_eligible = isnotnull(key[0])
    in_top_k = is_eligible & ~_pivot_predicate(
        key, select_kth_key(df.filter(is_eligible).select(*key), k), _ABOVE
    )
    top_k = materialize(
        df.filter(in_top_k)
        .orderBy(*key)
        .withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    row_index = col("rank") % (1 << _ROW_BITS)
    partition_sizes = dict(top_k.groupBy(partition_id).count().collect())
    start_ranks = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=1
        )
    )
    ranked = top_k.withColumn(
        "rank", array_literal(start_ranks, "array<long>")[partition_id] + row_index
    )
    return ranked.unionByName(df.filter(~in_top_k).withColumn("rank", null_rank))


def weighted_median(medians: Iterable[tuple[Key, int]]) -> Key:
    """Return the smallest key whose cumulative weight reaches half of the total."""
    keys, weights = zip(*sorted(medians), strict=True)
    cumulative_weights = np.cumsum(weights)
    return keys[np.searchsorted(2 * cumulative_weights, cumulative_weights[-1])]


def _block_medians(
    keys: DataFrame, pivot: Key | None
) -> dict[int, list[tuple[Key, int]]]:
    """Collect each block's median and key count for each side of the pivot. With no pivot, all keys count as above.

    The total counts are the same even if a retried task uses different block boundaries.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_rows):
            sides = np.full(block.shape[1], _EQUAL if pivot else _ABOVE)
            for column, bound in zip(block[::-1], (pivot or ())[::-1], strict=False):
                sides[column < bound], sides[column > bound] = _BELOW, _ABOVE
            for side in np.unique(sides).tolist():
                side_keys = block[:, sides == side]
                yield pa.record_batch(
                    {
                        "side": [side],
                        "median": [_median(side_keys)],
                        "size": [side_keys.shape[1]],
                    }
                )

    block_rows = BLOCK_ROWS
    medians_by_side = {_BELOW: [], _EQUAL: [], _ABOVE: []}
    for side, median, size in keys.mapInArrow(
        summarise, "side long, median array<long>, size long"
    ).collect():
        medians_by_side[side].append((tuple(median), size))
    return medians_by_side


def _blocks(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[np.ndarray]:
    """Combine record batches into blocks, each a matrix with one key per column."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        size += len(batch)
        if size >= block_rows:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _median(keys: np.ndarray) -> list[int]:
    """Return the lexicographic lower median, using one linear-time selection per component over the keys still tied."""
    index, median = (keys.shape[1] - 1) // 2, []
    while len(keys):
        value = np.partition(keys[0], index)[index]
        index -= np.count_nonzero(keys[0] < value)
        keys = keys[1:, keys[0] == value]
        median.append(int(value))
    return median


def _pivot_predicate(columns: Sequence[str], pivot: Key, side: int) -> Column:
    """Build a filter for keys strictly on ``side`` of the pivot. Plain comparisons allow Parquet predicate pushdown."""
    condition = lit(False)
    for column, bound in zip(map(col, columns[::-1]), pivot[::-1], strict=True):
        condition = (column < bound if side == _BELOW else column > bound) | (
            column == bound
        ) & condition
    return condition


def _total_size(medians: Iterable[tuple[Key, int]]) -> int:
    return sum(size for _, size in medians)
