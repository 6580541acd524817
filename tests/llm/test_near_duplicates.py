"""Test signatures against the published SuperMinHash algorithm and groups against all-pairs comparison, using synthetic texts."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import frames, queries
from forgelake.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets
from forgelake.llm.near_duplicates import NearDuplicateDetector, _assign_primary_buckets
from forgelake.llm.superminhash import (
    FRACTION_BITS,
    EMPTY_SLOT,
    band_keys,
    shingle_sets,
    compute_signatures,
)
from forgelake.llm.union_find import cluster_similar_sets
from forgelake.sources.scratch import Scratch
from tests.llm.samples import make_documents_df, generate_text, words
from tests.samples import rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    tokens = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def find_near_duplicates_brute_force(records, width):
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in records]
    groups, inverted_index = {doc_id: {doc_id} for doc_id, _ in records}, defaultdict(
        list
    )
    for row, (doc_id, shingles) in enumerate(doc_shingles):
        for other_row, overlap in Counter(
            other_row for shingle in shingles for other_row in inverted_index[shingle]
        ).items():
            other_id, other_shingles = doc_shingles[other_row]
            if None not in (doc_id, other_id) and 100 * overlap >= 80 * (
                len(shingles) + len(other_shingles) - overlap
            ):
                merged = groups[doc_id] | groups[other_id]
                groups |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(row)
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def mutate_text(rng, text, num_changes):
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_changes):
        tokens[position] = words(rng, 1)[0]
    return " ".join(tokens)


def make_set_pairs(count, common, own):
    """Return flat elements and offsets for set pairs with ``common`` shared and ``own`` unique elements per set."""
    elements = np.random.default_rng(1).integers(
        1 << 63, size=(count, 2, common + own), dtype=np.uint64
    )
    elements[:, 1, :common] = elements[:, 0, :common]
    return elements.ravel(), np.arange(2 * count + 1) * (common + own)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.text("aAbéÉ \t\n\x0b\x1c\xa0", max_size=14), min_size=2, max_size=5),
    st.integers(1, 3),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    elements, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    hashed = [set(part) for part in np.split(elements, offsets[1:-1])]
    unhashed = [get_shingles(t, width) for t in texts]
    assert np.diff(offsets).tolist() == [*map(len, unhashed)]
    assert [len(hashed[0] & other) for other in hashed] == [
        len(unhashed[0] & other) for other in unhashed
    ]


def test_early_stopping_matches_full_permutation_signatures():
    num_slots, sizes = 12, [0, 1, 2, 5, 30, 400]
    elements = mix64(np.arange(sum(sizes), dtype=np.uint64))
    expected = np.full((len(sizes), num_slots), EMPTY_SLOT)
    for row, element in zip(np.repeat(range(len(sizes)), sizes), elements, strict=True):
        order = list(range(num_slots))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            high_bits, fraction = divmod(random_bits, 1 << FRACTION_BITS)
            swap_index = rank + high_bits * (num_slots - rank) // (
                1 << (64 - FRACTION_BITS)
            )
            order[rank], order[swap_index] = order[swap_index], order[rank]
            expected[row, order[rank]] = min(
                int(expected[row, order[rank]]), (rank << FRACTION_BITS) + fraction
            )
    assert np.array_equal(
        compute_signatures(elements, sizes_to_offsets(sizes), num_slots), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    signatures = compute_signatures(*make_set_pairs(1000, common=20, own=10), 240)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 240)


@pytest.mark.parametrize("common", [8, 400])
def test_pairs_at_similarity_threshold_share_an_lsh_band(common):
    keys = band_keys(
        compute_signatures(*make_set_pairs(500, common, common // 8), 240), 40
    )
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_clustering_merges_transitively_under_first_label_and_skips_empty_sets():
    sets = [range(1, 10), range(9), range(2, 11), range(5, 14), [], []]
    elements = np.array([element for members in sets for element in members])
    merged_labels, roots = cluster_similar_sets(
        np.array([9, 1, 2, 3, 4, 5]), elements, sizes_to_offsets([*map(len, sets)]), 80
    )
    assert (merged_labels.to_pylist(), roots.to_pylist()) == ([1, 2], [9, 9])


def test_near_duplicate_query_matches_brute_force(spark, corpus, database):
    records = database.sql("SELECT doc_id, text FROM documents").fetchall()
    assert Counter(
        rows(queries.near_duplicate_groups(spark, corpus))
    ) == find_near_duplicates_brute_force(records, 2)


def test_groups_match_brute_force_with_small_tiles_and_oversized_buckets(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(1)
    original = generate_text(rng, 60)
    passage = generate_text(rng, 50)
    chain = [generate_text(rng, 60)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 3))
    texts = [mutate_text(rng, original, rng.randrange(6)) for _ in range(120)] + chain
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(4, 14))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    long_text = generate_text(rng, 100_000)
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        long_text,
        mutate_text(rng, long_text, 90),
    ]
    records = [
        *enumerate(texts + edge_cases),
        (None, original),
        (None, None),
        (0, texts[0]),
        (-1, "É"),
        (-1, "one"),
    ]
    detector = NearDuplicateDetector(shingle_words=2, block_weight=4000, crowd=6)
    assert Counter(
        rows(detector.group(make_documents_df(spark, records)))
    ) == find_near_duplicates_brute_force(records, 2)


def test_verification_cost_stays_linear_with_common_passage_and_large_group(
    spark, monkeypatch
):
    rng = random.Random(2)
    count = 2000
    tile_sizes = []
    verify = NearDuplicateDetector._verify
    original = generate_text(rng, 100)
    passage = generate_text(rng, 80)
    texts = [mutate_text(rng, original, 1) for _ in range(count)] + [
        f"{passage} {generate_text(rng, 15)}" for _ in range(count)
    ]
    # Prepend texts that share buckets with the large group but fall below the similarity threshold.
    texts[:0] = [
        " ".join([*original.split()[:80], generate_text(rng, 20)]) for _ in range(3)
    ]

    def verify_spy(detector, assignments_df, shingles_df):
        tile_sizes.extend(
            size for (size,) in rows(assignments_df.groupBy("tile").count(), "count")
        )
        return verify(detector, assignments_df, shingles_df)

    monkeypatch.setattr(NearDuplicateDetector, "_verify", verify_spy)
    groups_df = NearDuplicateDetector(
        shingle_words=2, block_weight=30_000, crowd=30
    ).group(make_documents_df(spark, enumerate(texts)))
    assert groups_df.filter("kept").count() == 3 + 1 + count
    assert sum(tile_sizes) < 3 * len(texts) and max(tile_sizes) < 200


def test_primary_bucket_id_is_most_central_member_of_largest_bucket(spark):
    buckets = [[1, 2, 3], [4, 5], [2, 4], [6, 7]]
    centrality = {1: 3, 2: 5, 3: 3, 4: 4, 5: 2, 6: 2, 7: 2}
    members = [
        (bucket, doc_id, 1, len(ids), centrality[doc_id])
        for bucket, ids in enumerate(buckets)
        for doc_id in ids
    ]
    schema = "bucket long, doc_id long, weight long, count long, centrality long"
    with Scratch(spark) as scratch:
        primary_buckets = rows(
            _assign_primary_buckets(spark.createDataFrame(members, schema), scratch),
            "doc_id",
            "home",
        )
    assert primary_buckets == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 4), (6, 7), (7, 7)]


def test_component_pairs_in_a_bucket_share_a_tile_without_duplicate_assignments(spark):
    rng = random.Random(3)
    components = {doc_id: 0 if doc_id < 300 else doc_id for doc_id in range(500)}
    buckets = [rng.sample(range(500), size) for size in (2, 3, 10, 60, 200, 500)]
    members = [
        (bucket, doc_id, components[doc_id], 1, len(ids), 0)
        for bucket, ids in enumerate(buckets)
        for doc_id in ids
    ]
    schema = "bucket long, doc_id long, component long, weight long, count long, majority long"
    with Scratch(spark) as scratch:
        assignments_df = NearDuplicateDetector(block_weight=150)._meetings(
            spark.createDataFrame(members, schema), scratch
        )
        assignments = rows(assignments_df, "doc_id", "tile")
    tiles = {
        doc_id: {tile for assigned_id, tile in assignments if assigned_id == doc_id}
        for doc_id in components
    }
    assert len(assignments) == len(set(assignments))
    assert all(
        tiles[left_id] & tiles[right_id]
        for left_id in components
        for right_id in range(300, 500)
    )
    assert {len(tiles[doc_id]) for doc_id in range(300)} == {2}


def test_prefix_buckets_use_rarest_shared_shingles_and_allow_disjoint_blocks(spark):
    doc_shingles = [
        (1, 1, 1, [*range(8), 20, 21]),
        (2, 2, 2, [*range(8), 20, 21]),
        (2, 3, 3, [*range(8), 30, 31, 32]),
    ]
    schema = "block long, doc_id long, component long, shingles array<long>"
    doc_shingles = spark.createDataFrame([*doc_shingles, (3, 4, 4, [40])], schema)
    with Scratch(spark) as scratch:
        assignments = rows(
            NearDuplicateDetector()._prefix_buckets(doc_shingles, scratch),
            "bucket",
            "doc_id",
        )
    assert sorted(assignments) == [(20, 1), (20, 2), (21, 1), (21, 2)]


def test_deduplicate_keeps_one_unchanged_row_per_group(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    expected = [(1, text), (4, other_text), (5, None), (6, ""), (None, text)]
    df = make_documents_df(
        spark, [*expected, (1, text), (2, text.upper()), (3, mutate_text(rng, text, 2))]
    )
    reordered_df = df.select(df.columns[::-1])
    deduplicated_df = NearDuplicateDetector().deduplicate(reordered_df)
    assert deduplicated_df.columns == reordered_df.columns
    assert rows(deduplicated_df, *df.columns) == rows(
        make_documents_df(spark, expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(NearDuplicateDetector().group(make_documents_df(spark, []))) == []
