"""Test block-max top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from forgelake.llm import queries
from forgelake.llm.top_k import BlockMaxIndex, quantize, top_k_search
from forgelake.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import with_clashing_columns
from tests.samples import column, rows


def run_top_k_search(spark, vectors, query_vectors, **options):
    inputs = (vectors, "vec_id"), (query_vectors, "query_id")
    dfs = (
        create_literal_df(spark, records, f"{id_col} long, weights array<long>")
        for records, id_col in inputs
    )
    return rows(top_k_search(*map(with_clashing_columns, dfs), **options))


def find_top_k_brute_force(vectors, query_vectors, k):
    def filter_valid(records):
        return [
            (vec_id, tuple(weights))
            for vec_id, weights in records
            if None not in (vec_id, weights, *(weights or ()))
        ]

    expected = []
    for query_id, query in set(filter_valid(query_vectors)):
        candidates = [
            (vec_id, weights)
            for vec_id, weights in filter_valid(vectors)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, weights, strict=False)), vec_id)
            for vec_id, weights in candidates
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def test_query_matches_reference_sql(spark, corpus, database):
    assert_same_rows(
        queries.nearest_vectors(spark, corpus).toArrow(),
        database,
        queries.NEAREST_VECTORS_SQL,
    )


def test_multi_tile_search_is_exact_with_ties_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    vectors = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.choice([3, 4, 4]))])
        for vec_id in range(-20, 150)
    ]
    vectors += [
        vectors[0],
        (5, [2, 2, 2, 2]),
        (200, []),
        (201, None),
        (202, [1, None]),
        (None, [9, 9, 9, 9]),
    ]
    vectors.append((203, [1] * 5000))
    query_vectors = vectors[:8] + vectors[-7:] + [vectors[25]]
    assert run_top_k_search(
        spark, vectors, query_vectors, k=5, block_size=3, tile_rows=11
    ) == find_top_k_brute_force(vectors, query_vectors, 5)


@pytest.mark.parametrize("scale", [1 << 13, 1 << 30])
def test_scores_are_exact_beyond_float_precision(spark, scale):
    vectors = [(vec_id, [scale + 1, vec_id]) for vec_id in range(4)]
    assert run_top_k_search(spark, vectors, vectors) == find_top_k_brute_force(
        vectors, vectors, 10
    )


def test_returns_no_rows_without_candidates_or_queries(spark):
    assert (
        run_top_k_search(spark, [(1, [1])], [(1, [1])])
        == run_top_k_search(spark, [], [(1, [1])])
        == run_top_k_search(spark, [], [])
        == []
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.integers(-100, 100, (50, 16)), 80, axis=0)
    weights = (centres + rng.integers(-5, 5, centres.shape)).astype(float)
    index = BlockMaxIndex(np.arange(len(weights)), weights, block_size=8)
    ids, _ = index.search(weights[7], own_id=-1, k=10)
    assert (
        ids.tolist() == np.argsort(-(weights @ weights[7]), kind="stable")[:10].tolist()
    )
    assert index.blocks_scored <= 25


def test_prunes_most_blocks_for_clustered_vectors_with_shuffled_ids():
    rng = np.random.default_rng(0)
    centres = rng.integers(-100, 100, (50, 32))[rng.integers(50, size=4003)]
    weights = (centres + rng.integers(-5, 5, centres.shape)).astype(float)
    index = BlockMaxIndex(np.arange(len(weights)), weights, block_size=8)
    for query in weights[:100]:
        ids, _ = index.search(query, own_id=-1, k=10)
        assert (
            ids.tolist() == np.argsort(-(weights @ query), kind="stable")[:10].tolist()
        )
    assert index.blocks_scored / (100 * len(weights) / 8) < 0.15


def test_prunes_identical_vectors_by_id():
    index = BlockMaxIndex(np.arange(4000), np.ones((4000, 2)), block_size=8)
    assert index.search(np.ones(2), own_id=0, k=10)[0].tolist() == list(range(1, 11))
    assert index.blocks_scored <= 5


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0009],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [2.0**100],
    ]
    df = create_literal_df(spark, enumerate(vectors), "n int, vector array<float>")
    weights = column(
        df.withColumn("weights", quantize(col("vector"), 1024)), "weights", by="n"
    )
    assert weights == [[512, -1, 0], [], *[None] * 5, [2**110]]


def test_large_weights_raise_only_when_a_returned_score_overflows_int64(spark):
    def get_top_k(k):
        query_df = quantized_df.filter("vec_id = 0").withColumnRenamed(
            "vec_id", "query_id"
        )
        return rows(top_k_search(quantized_df, query_df, k), "rank", "vec_id", "score")

    vectors_df = create_literal_df(
        spark,
        enumerate([[1, 0], [3e6, 0], [2, 1e38], [-1e38, 0]]),
        "vec_id long, x array<float>",
    )
    quantized_df = vectors_df.withColumn("weights", quantize(col("x"), 1024))
    assert get_top_k(2) == [(1, 1, 3_000_000 << 20), (2, 2, 2 << 20)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        get_top_k(3)
