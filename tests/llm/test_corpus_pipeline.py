"""Test the pipeline on a synthetic corpus with a targeted case for each stage and edge-case rows throughout."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from forgelake.sources.literals import create_literal_df
from tests.llm.samples import generate_text, with_clashing_columns
from tests.llm.test_packing import TOKENIZER
from tests.samples import rows

SCHEMA = "doc_id long, text string, lang string, source string"

RNG = random.Random(1)
CLEAN_TEXTS = {doc_id: generate_text(RNG, 200) for doc_id in range(1, 9)} | {
    9: generate_text(RNG, 30_000),
    None: generate_text(RNG, 50),
}
FOOTER = generate_text(RNG, 8)
ITEM = generate_text(RNG, 20)
OWN_WORDS = generate_text(RNG, 40)
DIRTY_DOCUMENTS = [
    (20, None),
    (21, ""),
    (22, "1 2 3"),
    (23, f"{CLEAN_TEXTS[1]} {CLEAN_TEXTS[2]}\n{FOOTER}"),
    (24, f"{OWN_WORDS}\n{FOOTER}"),
    (25, CLEAN_TEXTS[3]),
    (26, f"{CLEAN_TEXTS[4]} kalo"),
    (27, f"{generate_text(RNG, 90)} {ITEM.upper()}"),
    (5, CLEAN_TEXTS[5]),
]


def make_corpus_df(spark, records):
    records_with_metadata = [
        (doc_id, text, None if doc_id == 2 else "hill", None)
        for doc_id, text in records
    ]
    df = create_literal_df(spark, records_with_metadata, SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    return with_clashing_columns(df)


@pytest.fixture
def folder(spark, tmp_path):
    make_corpus_df(spark, [*CLEAN_TEXTS.items(), *DIRTY_DOCUMENTS]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_literal_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(session, docs, corpus):
            stage_inputs.append(rows(docs))
            return stage(session, docs, corpus)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = rows(corpus_pipeline.run(spark, folder), "doc_id", "start", "ids")

    ids = [{row[0] for row in docs} for docs in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:], strict=False)] == [
        {20, 21, 22},
        {25},
        {26},
        {27},
    ]
    expected_texts = CLEAN_TEXTS | {23: dict(DIRTY_DOCUMENTS)[23], 24: OWN_WORDS}
    assert stage_inputs[-1] == rows(make_corpus_df(spark, expected_texts.items()))
    for doc_id, text in expected_texts.items():
        *token_ids, eos_id = np.frombuffer(
            b"".join(row[2] for row in sequences if row[0] == doc_id), "<u4"
        ).tolist()
        assert (TOKENIZER.decode(token_ids), eos_id) == (text, 1)


def test_contaminated_document_is_dropped_even_after_line_deduplication(
    spark, tmp_path
):
    rng = random.Random(2)
    benchmark_item = "\n".join(generate_text(rng, count) for count in (8, 30, 5))
    contaminated = [
        (doc_id, f"{generate_text(rng, 90)} {benchmark_item} {generate_text(rng, 90)}")
        for doc_id in (30, 31)
    ]
    make_corpus_df(spark, [(1, CLEAN_TEXTS[1]), *contaminated]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_literal_df(
        spark, [(1, benchmark_item)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert set(rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == {(1,)}


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = make_corpus_df(spark, []).drop("n_chars")
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert [result.dtypes for result in results[:-1]] == [empty_df.dtypes] * 4
