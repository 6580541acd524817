"""Test word vectors against a reference implementation and the classifier on held-out rows. Junk texts are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import xxhash64
from xxhash import xxh3_64_intdigest

from forgelake.llm import queries
from forgelake.llm.corpus import read_table
from forgelake.llm.network import MLPClassifier
from forgelake.llm.quality import QualityModel
from forgelake.llm.word_vectors import WordVectors, index_vector_positions
from forgelake.llm.words import split_words
from forgelake.sources.literals import create_literal_df
from tests.llm.samples import make_documents_df, generate_text, with_clashing_columns
from tests.samples import rows


def make_labels_df(spark, records):
    return with_clashing_columns(
        create_literal_df(spark, records, "doc_id long, quality int")
    )


def compute_reference_features(texts, num_buckets=1 << 16, dimensions=64):
    """Return pooled word vector features by document ID, computed one word at a time."""

    def hash_tokens(text):
        tokens = regex.findall(r"[\p{L}\p{N}\p{M}]+|[^\s\p{L}\p{N}\p{M}]+", text)
        return [
            xxh3_64_intdigest(token.encode("utf-32-le")) % num_buckets
            for token in tokens
        ]

    def pool_vectors(words):
        log_length = math.log1p(len(words))
        return [
            *vectors[words].mean(axis=0),
            *vectors[words].std(axis=0),
            log_length,
            log_length - math.log1p(len(set(words))),
        ]

    index_vectors, sums = np.zeros((2, num_buckets, dimensions))
    for positions, sign in zip(
        index_vector_positions(num_buckets, dimensions), (1, -1, 1, -1), strict=True
    ):
        index_vectors[np.arange(num_buckets), positions] += sign
    words_by_doc = {doc_id: hash_tokens(text) for doc_id, text in texts.items()}
    for words in words_by_doc.values():
        for i, word in enumerate(words):
            sums[word] += index_vectors[
                words[max(i - 2, 0) : i] + words[i + 1 : i + 3]
            ].sum(axis=0)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return {
        doc_id: np.array(pool_vectors(words)) for doc_id, words in words_by_doc.items()
    }


def test_split_words_splits_on_character_class_boundaries():
    text = "Héllo,  wo2rld!! 語語 a\u0301"
    for verbatim, expected in (
        (True, "Héllo , wo2rld !! 語 語 a\u0301"),
        (False, "Héllo wo2rld 語 語 a\u0301"),
    ):
        words = split_words(pa.array(["", text]), verbatim=verbatim)
        assert [
            text[start:end] for start, end in zip(words.starts, words.ends, strict=True)
        ] == expected.split()


def test_word_vector_is_normalised_sum_of_context_index_vectors(spark):
    rng = random.Random(1)
    num_buckets = 700
    dimensions = 16
    texts = [
        generate_text(rng, count, syllables="a b c") for count in (0, 1, 2, 40, 300)
    ] * 2
    index_vectors = np.zeros((num_buckets, dimensions))
    for positions, sign in zip(
        index_vector_positions(num_buckets, dimensions), (1, -1, 1, -1), strict=True
    ):
        index_vectors[np.arange(num_buckets), positions] += sign
    sums = np.zeros((num_buckets, dimensions))
    for text in texts:
        words = (
            split_words(pa.array([text]), verbatim=True).hashes % num_buckets
        ).tolist()
        for i, word in enumerate(words):
            sums[word] += index_vectors[
                words[max(i - 2, 0) : i] + words[i + 1 : i + 3]
            ].sum(axis=0)
    model = WordVectors.learn(
        make_documents_df(spark, [*enumerate(texts), (None, None)]),
        num_buckets,
        dimensions,
    )
    assert model.vectors == pytest.approx(
        sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1), abs=1e-6
    )


def test_mlp_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 2))
    true_labels = features[:, 0] * features[:, 1] > 0
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    probabilities = MLPClassifier.fit(
        features[:4000], noisy_labels[:4000].astype(float)
    ).probabilities(features[4000:])
    assert np.mean((probabilities > 0.5) == true_labels[4000:]) > 0.93
    confidence = np.maximum(probabilities, 1 - probabilities).mean()
    assert confidence == pytest.approx(
        np.mean((probabilities > 0.5) == noisy_labels[4000:]), abs=0.05
    )


def test_held_out_recall_is_high_for_both_classes(spark, corpus, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    scored_rows = rows(queries.quality_scores(spark, corpus))
    assert [row[:2] for row in scored_rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in range(1000)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored_rows
    )
    for quality in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and labels.get(doc_id) == quality
        ]
        assert np.mean(np.equal(predictions, quality)) >= 0.9


def test_scores_match_reference_model_trained_without_held_out_labels(
    spark, corpus, database
):
    def compute_reference_score(pooled):
        hidden = np.tanh(
            (pooled - network.centre) / network.scale @ network.hidden_weights
            + network.hidden_bias
        )
        return 1 / (
            1
            + math.exp(
                -(hidden @ network.output_weights + network.output_bias[0])
                / network.temperature
            )
        )

    features = compute_reference_features(
        dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
    )
    labels = dict(
        database.sql(
            "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
        ).fetchall()
    )
    sample_order = rows(
        read_table(spark, corpus, "documents").select(
            xxhash64("doc_id", "text").alias("draw"), "doc_id"
        )
    )
    train_ids = [
        doc_id
        for _, doc_id in sample_order
        if doc_id in labels and zlib.crc32(b"%d" % doc_id) % 4 != 2
    ]
    network = MLPClassifier.fit(
        np.array([features[doc_id] for doc_id in train_ids]),
        np.array([labels[doc_id] for doc_id in train_ids], float),
    )
    expected = {
        doc_id: compute_reference_score(pooled) for doc_id, pooled in features.items()
    }
    assert dict(
        rows(queries.quality_scores(spark, corpus), "doc_id", "score")
    ) == pytest.approx(expected, abs=1e-3)


def test_edge_case_rows_do_not_corrupt_training_and_get_valid_scores(spark):
    rng = random.Random(2)

    def make_junk_text(count):
        return " ".join(
            f"{word} ###" for word in generate_text(rng, count, syllables="X Y").split()
        )

    def make_clean_text(count):
        return generate_text(rng, count, syllables="a b")

    records = [
        (
            doc_id,
            (make_junk_text, make_clean_text)[doc_id % 2](rng.choice([10, 100, 3000])),
        )
        for doc_id in range(120)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, make_clean_text(2000) + " " + make_junk_text(100_000)),
        (None, make_clean_text(50)),
        records[1],
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(100)] + [
        (None, 0),
        (1, None),
        (999, 0),
        (3, 1),
    ]
    df = make_documents_df(spark, records + edge_cases)
    scored_rows = rows(
        QualityModel.fit(df, make_labels_df(spark, labels), max_labelled_rows=90).score(
            df
        ),
        "doc_id",
        "score",
    )
    scores = dict(scored_rows)
    assert (
        len(scored_rows) == 125
        and scored_rows[1] == scored_rows[2]
        and 0 <= scores[200] == scores[201] <= 1
    )
    assert [round(scores[doc_id]) for doc_id in (*range(100, 120), 202, None)] == [
        0,
        1,
    ] * 11


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, score
):
    df = make_documents_df(spark, [(1, "some words"), (2, "other words"), (3, None)])
    assert (
        rows(QualityModel.fit(df, make_labels_df(spark, marks)).score(df), "score")
        == [(score,)] * 3
    )


def test_empty_input_returns_no_scores(spark):
    df = make_documents_df(spark, [])
    assert rows(QualityModel.fit(df, make_labels_df(spark, [(1, 1)])).score(df)) == []
