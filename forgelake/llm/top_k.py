"""Exact top-k search by inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024), with each
vector dimension treated as a term. Weights may be negative, so each block also stores the minimum per term, as the
maximum of the negated term. As in the paper, rows are first reordered by recursive bisection, so that each block
holds similar vectors and has tight score bounds.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from forgelake.llm.arrays import from_list_array
from forgelake.llm.tasks import ship_package
from forgelake.operators.skew import top_per_group
from forgelake.session import fixed_partitions
from forgelake.sources.scratch import materialize

_LOWEST_SCORE = -(1 << 63)
_HIGHEST_SCORE = (1 << 63) - 1
_POWER_STEPS = 2


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, which represents it exactly at any magnitude.

    The result is null if the vector is null, or if any component is null or non-finite after scaling.
    """
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    floored = transform(
        scaled,
        lambda value: when(F.abs(value) < 2.0**53, floor(value)).otherwise(value),
    )
    return when(forall(scaled, lambda value: F.abs(value) < math.inf), floored)


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_size: int = 8,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``vectors`` needs a ``vec_id`` and ``queries`` a ``query_id``; both need integer-valued ``weights``, e.g. from
    ``quantize``. Vectors are partitioned into shards and queries into batches of up to about ``tile_rows`` rows. A task
    searches one tile (a shard and a batch) at a time, so neither input has to fit in memory. There are at least as
    many tiles as partitions.

    A query never matches a vector with the same id, and ties are broken by the smaller ``vec_id``. Rows with a null
    id, null weights or a null weight are dropped. Shorter or empty vectors are zero-padded. Duplicate vector rows
    are separate matches; duplicate query rows are deduplicated, and different queries that share an id are ranked
    separately. If either input is empty, so is the result. Other columns are ignored. Scores are exact for weights
    of any magnitude, and the search fails only if a score in the result would overflow 64 bits.
    """
    if min(k, block_size, tile_rows) < 1:
        raise ValueError("k, block_size and tile_rows must be positive")
    ship_package(vectors.sparkSession)
    # Adjacent rows tend to be similar, so shard them in contiguous chunks to keep the bounds tight.
    chunk_id = floor(monotonically_increasing_id() / max(block_size, tile_rows // 64))
    vectors = materialize(
        _filter_valid_vectors(vectors, "vec_id").withColumn("stretch", chunk_id)
    )
    queries = materialize(
        _filter_valid_vectors(queries, "query_id")
        .distinct()
        .withColumn("variant", xxhash64("weights"))
    )
    num_shards, num_batches = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (vectors, queries)
    )
    num_shards = max(
        num_shards, math.ceil(fixed_partitions(vectors.sparkSession) / num_batches)
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_tile(vector_table, query_table, k, block_size)

    shards_df = vectors.withColumns(
        {
            "shard": pmod(F.hash("stretch"), num_shards),
            "batch": explode_range(num_batches),
        }
    )
    batches_df = queries.withColumns(
        {
            "shard": explode_range(num_shards),
            "batch": pmod(F.hash("query_id", "variant"), num_batches),
        }
    )
    tiles = shards_df.groupBy("shard", "batch").cogroup(
        batches_df.groupBy("shard", "batch")
    )
    candidates_df = tiles.applyInArrow(
        search, "query_id long, variant long, vec_id long, score long, excess long"
    )
    top_k_df = top_per_group(
        candidates_df,
        ["query_id", "variant"],
        [desc("score"), desc("excess"), "vec_id"],
        k,
    )
    score = when(col("excess") == 0, col("score")).otherwise(
        raise_error("a best score does not fit 64 bits")
    )
    return top_k_df.select(
        "query_id", col("position").alias("rank"), "vec_id", score.alias("score")
    )


class BlockMaxIndex:
    """Vectors grouped into blocks by similarity, with a forward index and per-term min/max weights for each block."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        num_blocks = math.ceil(len(ids) / block_size)
        positions = np.arange(num_blocks * block_size).reshape(num_blocks, block_size)
        # Pad the last block by repeating its last row, which leaves its bounds unchanged.
        row_indices = _bisection_order(ids, weights, block_size)[
            np.minimum(positions, len(ids) - 1)
        ]
        self._is_real = positions < len(ids)
        self._ids = ids[row_indices]
        self._least_ids = self._ids.min(axis=1)
        self._forward = weights[row_indices]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores. Blocks are scored by descending upper bound, in growing batches."""
        bounds = self._maxima @ np.maximum(np.concatenate([query, -query]), 0)
        pending = np.argsort(-bounds, kind="stable")
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        batch_size = 1
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            self.blocks_scored += len(blocks)
            new_ids = self._ids[blocks].ravel()
            new_scores = self._forward[blocks].reshape(len(new_ids), -1) @ query
            is_candidate = self._is_real[blocks].ravel() & (new_ids != own_id)
            if len(ids) == k:
                is_candidate &= new_scores >= scores[-1]
            ids = np.concatenate([ids, new_ids[is_candidate]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                may_win_tie = (bounds[pending] == scores[-1]) & (
                    self._least_ids[pending] < ids[-1]
                )
                pending = pending[(bounds[pending] > scores[-1]) | may_win_tie]
            batch_size *= 4
        return ids, scores


def _bisection_order(
    ids: np.ndarray, weights: np.ndarray, block_size: int
) -> np.ndarray:
    """Order rows by recursive bisection along their approximate principal direction, down to single blocks.

    All partitions of a level are split in one pass. Equal vectors stay in id order. The order does not affect results.
    """
    points = weights.astype(float)
    points = (points / max(np.abs(points).max(), 1)).astype(np.float32)
    order = np.argsort(ids)
    boundaries = np.array([0, len(ids)])
    initial_direction = np.random.default_rng(0).standard_normal(
        points.shape[1], np.float32
    )
    while (sizes := np.diff(boundaries)).max() > block_size:
        starts = boundaries[:-1]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        centred = points[order]
        centred -= (
            np.add.reduceat(centred, starts) / sizes[:, None].astype(np.float32)
        )[partition_ids]
        projections = np.einsum("ij,j->i", centred, initial_direction)
        for _ in range(_POWER_STEPS):
            directions = np.add.reduceat(
                centred * np.sign(projections)[:, None], starts
            )
            projections = np.einsum("ij,ij->i", centred, directions[partition_ids])
        order = order[np.lexsort((projections, partition_ids))]
        boundaries = np.union1d(
            boundaries, starts + -(-sizes // block_size) // 2 * block_size
        )
    return order


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    exact_type = (
        "array<double>"
        if dict(df.dtypes)["weights"] == "array<double>"
        else "array<long>"
    )
    df = df.select(col(id_column).cast("long"), col("weights").cast(exact_type))
    return df.filter(isnotnull(id_column) & forall("weights", isnotnull))


def _search_tile(
    vector_table: pa.Table, query_table: pa.Table, k: int, block_size: int
) -> pa.Table:
    query_rows, ids, scores = ([np.empty(0, np.int64)] for _ in range(3))
    if len(vector_table) and len(query_table):
        weights, queries = _to_exact_matrices(
            vector_table["weights"], query_table["weights"]
        )
        index = BlockMaxIndex(vector_table["vec_id"].to_numpy(), weights, block_size)
        for row, query_id in enumerate(query_table["query_id"].to_numpy()):
            top_ids, top_scores = index.search(queries[row], query_id, k)
            query_rows.append(np.full(len(top_ids), row))
            ids.append(top_ids)
            scores.append(top_scores)
    query_keys = query_table.select(["query_id", "variant"]).take(
        np.concatenate(query_rows)
    )
    exact_scores = np.concatenate(scores)
    clipped = exact_scores.clip(_LOWEST_SCORE, _HIGHEST_SCORE)
    results = [
        np.concatenate(ids),
        clipped.astype(np.int64),
        np.sign(exact_scores - clipped).astype(np.int64),
    ]
    return pa.table(
        [*query_keys.columns, *results],
        [*query_keys.column_names, "vec_id", "score", "excess"],
    )


def _to_exact_matrices(*weight_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad the vectors and queries to the same width, using the fastest dtype that keeps every sum exact."""
    ragged = [from_list_array(column) for column in weight_columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in ragged)
    weights, queries = matrices = [
        np.zeros((len(offsets) - 1, width), values.dtype) for values, offsets in ragged
    ]
    for matrix, (values, offsets) in zip(matrices, ragged, strict=True):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    score_bound = (
        np.abs(queries.astype(float)) @ np.abs(weights.astype(float)).max(axis=0)
    ).max()
    max_magnitude = max(
        score_bound, *(np.abs(matrix.astype(float)).max() for matrix in matrices)
    )
    if max_magnitude >= 2**52:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    return [
        matrix.astype(np.float32 if max_magnitude < 2**24 else np.float64)
        for matrix in matrices
    ]
