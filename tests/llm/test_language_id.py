"""Test cross-parsing against substring search, and predictions on held-out documents. Toy languages are synthetic."""

import math
import random
import re
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import language_id, queries
from forgelake.llm.corpus import read_table
from forgelake.llm.language_id import LanguageModel, SuffixAutomaton, to_chunk_matrix
from forgelake.sources.literals import create_literal_df
from tests.llm.samples import make_documents_df, generate_text
from tests.samples import rows

SYLLABLES = {
    "hill": "ka lo mi nu ta",
    "lake": "sch ei ung ber ch",
    "river": "да ло ми ну ка",
}


def make_labelled_df(spark, records):
    return create_literal_df(spark, records, "text string, lang string")


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=60).map(bytes),
    st.lists(st.integers(0, 4), max_size=150).map(bytes),
)
def test_automaton_finds_longest_matches_across_chunks(reference, text):
    text += reference * 5
    automaton = SuffixAutomaton(np.frombuffer(reference, np.uint8), alphabet_size=5)
    with patch.multiple(language_id, STRETCH=7, RUN_UP=2):
        starts = automaton.phrase_starts(to_chunk_matrix(np.frombuffer(text, np.uint8)))
    assert starts[: len(text)].sum() == count_phrases_brute_force(text, reference)


def test_predicts_language_with_lowest_brute_force_encoding_cost(database):
    def normalize(text):
        return re.sub(r"[\W\d_]+", " ", text.lower())

    records = database.sql(
        "SELECT text, lang FROM documents WHERE n_chars < 2000 ORDER BY doc_id"
    ).fetchall()
    texts = {
        lang: " ".join(text for text, label in records[:100] if label == lang)
        for _, lang in records
    }
    references = {lang: normalize(texts[lang]) + " " for lang in sorted(texts)}
    model = LanguageModel.of_samples({lang: [text] for lang, text in texts.items()})
    held_out = [
        text[: 5 + i]
        for i, (text, _) in enumerate(records[100:300])
        if normalize(text[:5]).strip()
    ]
    for text, prediction in zip(
        held_out, model.judge(pa.array(held_out)).to_pylist(), strict=True
    ):
        bit_costs = {
            lang: count_phrases_brute_force(normalize(text), reference)
            * math.log2(len(reference) + len(model.alphabet))
            for lang, reference in references.items()
        }
        assert prediction["lang_pred"] == min(bit_costs, key=bit_costs.get)


def test_large_alphabets_keep_characters_distinct():
    rng = random.Random(1)
    alphabets = {
        lang: [chr(0x4E00 + start + n) for n in range(3000)]
        for lang, start in (("east", 0), ("west", 3000))
    }
    vocabularies = {
        lang: ["".join(rng.choices(letters, k=3)) for _ in range(2000)]
        for lang, letters in alphabets.items()
    }
    model = LanguageModel.of_samples(
        {lang: ["".join(words)] for lang, words in vocabularies.items()}
    )
    predictions = model.judge(
        pa.array(["".join(rng.choices(words, k=9)) for words in vocabularies.values()])
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions] == [
        "east",
        "west",
    ] and len(model.alphabet) > 5000


def test_rejects_unknown_language_in_known_script_and_keeps_held_out_documents(
    spark, corpus
):
    finnish = "Aamulla satoi lunta, joten lapset hiihtivät kouluun metsän halki ja söivät eväänsä järven rannalla."
    documents_df = read_table(spark, corpus, "documents")
    model = LanguageModel.fit(documents_df.filter("doc_id % 2 = 0"))
    assert model.judge(pa.array([finnish])).to_pylist()[0]["score"] < 0.01
    held_out_df = documents_df.filter("doc_id % 2 = 1 and n_chars > 50")
    assert model.keep_identified(held_out_df).count() == held_out_df.count()


def test_fit_samples_whole_texts_within_limits_or_falls_back_to_shortest(
    spark, monkeypatch
):
    monkeypatch.setattr(LanguageModel, "of_samples", dict)
    records = [(f"text number {n}", "short") for n in range(100, 400)] + [
        ("x" * n, "long") for n in (900, 800)
    ]
    for limits, expected_size in [
        ({"sample_rows": 9, "sample_chars": 700}, 9),
        ({"sample_chars": 100}, 6),
    ]:
        samples = LanguageModel.fit(make_labelled_df(spark, records), **limits)
        assert (
            samples["long"] == ["x" * 800]
            and len(set(samples["short"]) & dict(records).keys()) == expected_size
        )


def test_predicts_language_of_held_out_documents(spark, corpus, database):
    labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = rows(queries.predicted_languages(spark, corpus))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_identify_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(1)
    examples = [
        (generate_text(rng, 40, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    model = LanguageModel.fit(
        make_labelled_df(
            spark,
            [*examples, *examples[:1] * 900, (None, "a"), ("12", "b"), ("ka", None)],
        )
    )
    assert list(model.languages) == list(SYLLABLES)

    hill_text, lake_text, river_text = (
        generate_text(rng, 30, syllables=syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        None,
        "",
        "12 ?! \u0301",
        hill_text.upper(),
        river_text.upper(),
        f"{hill_text} " * 500 + f"{lake_text} " * 2500,
        "你好世界" * 9,
    ]
    df = make_documents_df(
        spark, [*enumerate(texts), (None, hill_text), (None, hill_text)]
    )
    predictions = rows(model.identify(df), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions[:6] + predictions[7:]] == ["und"] * 3 + [
        "hill",
        "river",
        "lake",
        "hill",
        "hill",
    ]
    assert [round(score, 2) for *_, score in predictions] == [0, 0, 0, 1, 1, 1, 0, 1, 1]
    assert rows(model.keep_identified(df)) == rows(
        df.filter("doc_id is null or doc_id between 3 and 5")
    )


def test_language_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(
        make_labelled_df(spark, [("the same words", "b"), ("the same words", "a")])
    )
    [(lang, score)] = rows(
        model.identify(make_documents_df(spark, [(1, "the same words")])),
        "lang_pred",
        "score",
    )
    assert (lang, round(score, 6)) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined_language(spark):
    model = LanguageModel.fit(make_labelled_df(spark, []))
    df = make_documents_df(spark, [(1, "words"), (2, "12")])
    assert rows(model.identify(df), "lang_pred", "score") == [("und", 0.0)] * 2
    assert rows(model.keep_identified(df), "doc_id") == [(1,)]
    assert rows(model.identify(make_documents_df(spark, []))) == []
