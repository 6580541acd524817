"""Test top-k selection against sorting and importance sampling against a Python reference, using synthetic texts."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from forgelake.llm import queries, selection
from forgelake.llm.hashed_ngrams import ngram_checksums
from forgelake.llm.importance import ImportanceModel
from forgelake.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import connect_to_corpus, make_documents_df, generate_text
from tests.samples import rows


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_reference_sample(
    records, targets, percent, min_words, seed, num_buckets=10_000, max_words=2
):
    def extract_features(text):
        words = words_of(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    doc_features = [extract_features(text) for _, text in records]
    source_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(b for text in targets for b in extract_features(text))
    source_total = source_counts.total()
    target_total = target_counts.total()
    ratios = (
        (target_counts[b] + 1)
        * (source_total + num_buckets)
        / ((source_counts[b] + 1) * (target_total + num_buckets))
        for b in range(num_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    result, candidates = [], []
    for (doc_id, text), features in zip(records, doc_features, strict=True):
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        uniform = (
            int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        result.append([doc_id, len(features), weight, score, None])
        if doc_id is not None and len(words_of(text)) >= min_words:
            candidates.append(result[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[-1] = rank
    return Counter(map(tuple, result))


@hypothesis_settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ9 _\n\x00\x7fé😀", max_size=30) | st.text(max_size=9),
        min_size=1,
        max_size=6,
    )
)
def test_ngram_checksums_match_crc32_of_joined_words(texts):
    for length, (checksums, offsets) in enumerate(
        ngram_checksums(pa.array(texts), 3), start=1
    ):
        for words, (start, end) in zip(
            map(words_of, texts), pairwise(offsets), strict=True
        ):
            ngrams = [
                b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)
            ]
            assert checksums[start:end].tolist() == list(map(zlib.crc32, ngrams))


def test_select_kth_key_is_exact_and_prunes_at_least_a_quarter_per_pass(
    spark, settings, monkeypatch
):
    rng = random.Random(1)
    sizes = []
    weighted_median = selection.weighted_median

    def weighted_median_spy(medians):
        sizes.append(sum(size for _, size in medians))
        return weighted_median(medians)

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    for name, value in {
        "BLOCK_ROWS": 40,
        "FINISH_ROWS": 0,
        "weighted_median": weighted_median_spy,
    }.items():
        monkeypatch.setattr(selection, name, value)
    keys = [(0, 0)] * 200 + [(n // 9, -n) for n in range(200)]
    keys += [(rng.randint(-3, 3), -(2**63) + n) for n in range(200)]
    df = create_literal_df(spark, keys, "first long, second long").coalesce(3)
    for k in (1, 250, 600):
        sizes.clear()
        assert selection.select_kth_key(df, k) == sorted(keys)[k - 1]
        assert all(4 * after <= 3 * before for before, after in pairwise(sizes))
    with pytest.raises(ValueError, match="no key number 601"):
        selection.select_kth_key(df, 601)


def test_ties_at_cutoff_are_broken_by_lowest_id(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(selection, "FINISH_ROWS", 10)
    records = [(None if key % 10 == 0 else key % 3, key) for key in range(100)]
    ranked_df = selection.rank_first_k(
        create_literal_df(spark, records[::-1], "descent long, id long"),
        ["descent", "id"],
        41,
    )
    expected_top_k = sorted(record for record in records if record[0] is not None)[:41]
    assert rows(ranked_df, "rank", "descent", "id")[:41] == [
        (rank, *key) for rank, key in enumerate(expected_top_k, 1)
    ]
    assert ranked_df.filter("rank is null").count() == 59


@pytest.mark.parametrize(("percent", "max_words"), [(0, 1), (40, 3), (100, 2)])
def test_edge_case_weights_and_sampling_match_reference(spark, percent, max_words):
    rng = random.Random(2)
    records = [
        (doc_id, generate_text(rng, rng.randint(1, 9))) for doc_id in range(-3, 20)
    ]
    records += [
        (20, None),
        (21, ""),
        (22, "?! _"),
        (23, "ÉCOLE İx K_9 b 😀"),
        (24, generate_text(rng, 100_000)),
    ]
    records += [(25, "a b c d")] * 3 + [(None, "a b c d")]
    targets = [None, "", records[5][1], "A b, C"]
    df = make_documents_df(spark, records).selectExpr(
        "*", "1 as weight", "2 as row", "3 as n_words"
    )
    model = ImportanceModel.fit(
        df,
        make_documents_df(spark, enumerate(targets)),
        buckets=97,
        max_words=max_words,
    )
    actual = rows(model.draw(df, percent, min_words=3, seed=5))
    assert Counter(actual) == compute_reference_sample(
        records, targets, percent, 3, 5, 97, max_words
    )


def test_sampling_favors_target_distribution_and_handles_empty_input(spark):
    rng = random.Random(3)
    target_kwargs, other_kwargs = (
        {"syllables": syllables} for syllables in ("ka lo mi", "ze vu to")
    )
    df = make_documents_df(
        spark,
        [
            (
                doc_id,
                generate_text(
                    rng, 40, **(other_kwargs if doc_id % 4 else target_kwargs)
                ),
            )
            for doc_id in range(200)
        ],
    )
    empty_df = make_documents_df(spark, [])
    model = ImportanceModel.fit(
        df, make_documents_df(spark, [(1, generate_text(rng, 30_000, **target_kwargs))])
    )
    sample = rows(model.resample(df, percent=10))
    assert len(sample) == 20 and set(sample) < set(rows(df))
    assert sum(row[0] % 4 == 0 for row in sample) >= 12
    assert (
        set(ImportanceModel.fit(empty_df, empty_df).gains) == {0}
        and rows(model.draw(empty_df, 50)) == []
    )


def test_importance_sample_query_matches_python_reference(
    spark, corpus, database, monkeypatch
):
    monkeypatch.setattr(selection, "FINISH_ROWS", 100)
    records = database.sql("SELECT doc_id, text FROM documents").fetchall()
    targets = [
        text for (text,) in database.sql("SELECT text FROM benchmark").fetchall()
    ]
    result_df = queries.importance_sample(spark, corpus)
    assert Counter(rows(result_df)) == compute_reference_sample(
        records, targets, 25, 20, 7
    )
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}


def test_importance_sample_query_matches_reference_sql(spark, odd_corpus):
    result_df = queries.importance_sample(spark, odd_corpus)
    assert_same_rows(
        result_df.toArrow(),
        connect_to_corpus(odd_corpus),
        queries.IMPORTANCE_SAMPLE_SQL,
    )
