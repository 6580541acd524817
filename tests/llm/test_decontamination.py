"""Test benchmark matching against a dynamic-programming edit distance reference, using synthetic data."""

import json
import random
import re
from difflib import SequenceMatcher

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import decontamination, queries
from forgelake.llm.decontamination import (
    SegmentIndex,
    closest_end,
    decontaminate,
    drop_residual_contamination,
    find_contamination,
)
from forgelake.sources.literals import create_literal_df
from tests.llm.samples import make_documents_df, generate_text, with_clashing_columns
from tests.samples import rows

BENCHMARK_ITEM = "Which of the seven Élan planets lies nearest to its sun?"


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def compute_edit_distances_by_end(pattern, text):
    row = [0] * (len(text) + 1)
    for prefix_length, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [prefix_length]
        for end, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (pattern_token != text_token),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return row


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_search_returns_minimum_edit_distance(pattern, text):
    distances = compute_edit_distances_by_end(pattern, text)
    assert closest_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("error_percent", [0, 20, 45])
def test_search_matches_brute_force_for_edit_budget_and_passage_rules(
    error_percent, monkeypatch
):
    monkeypatch.setattr(decontamination, "_PORTION", 500)
    rng = random.Random(error_percent)
    items = [rng.choices("abcd", k=rng.randint(3, 30)) for _ in range(25)]
    texts = []
    for item in items * 3:
        edited = list(item)
        for _ in range(rng.randint(0, len(item) // 3)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        prefix, suffix = (
            rng.choices("abcde", k=rng.randint(0, max_length)) for max_length in (15, 9)
        )
        texts.append(prefix + edited + suffix)

    index = SegmentIndex(
        pa.table({"item_id": range(25), "text": [*map(" ".join, items)]}),
        error_percent,
        min_words=5,
    )
    for text, matches in zip(
        texts, index.search(pa.array(map(" ".join, texts))).to_pylist(), strict=True
    ):
        min_distances = {
            item_id: min(compute_edit_distances_by_end(item, text))
            for item_id, item in enumerate(items)
            if len(item) >= 5
        }
        expected = {
            item_id: distance
            for item_id, distance in min_distances.items()
            if 100 * distance <= error_percent * len(items[item_id])
        }
        for item_id, item in enumerate(items):
            if (
                overlap := SequenceMatcher(None, item, text, autojunk=False)
                .find_longest_match()
                .size
            ) >= 13:
                expected.setdefault(item_id, len(item) - overlap)
        assert {match["item_id"]: match["distance"] for match in matches} == expected
        for match in matches:
            span = " ".join(text)[match["start"] : match["end"]].split()
            assert (
                compute_edit_distances_by_end(items[match["item_id"]], span)[-1]
                == match["distance"]
            )


def test_any_13_gram_matches_every_item_containing_it():
    item = generate_text(random.Random(2), 60).split()
    items = pa.table({"item_id": [1, 2], "text": [" ".join(item), " ".join(item[20:])]})
    index = SegmentIndex(items, error_percent=20, min_words=5)
    passages = [" ".join(item[start : start + 13]) for start in range(48)]
    results = index.search(
        pa.array(f"so: {passage.upper()}, no" for passage in passages)
    ).to_pylist()
    for start, (passage, matches) in enumerate(zip(passages, results, strict=True)):
        expected = [
            (1, 47, 4, 4 + len(passage), "passage"),
            (2, 27, 4, 4 + len(passage), "passage"),
        ]
        assert [tuple(match.values()) for match in matches] == expected[
            : 1 + (start >= 20)
        ]
    too_short = [" ".join(item[start : start + 12]) for start in range(0, 60, 12)]
    assert index.search(pa.array(too_short)).to_pylist() == [[]] * 5


@pytest.mark.parametrize("own_words", [10, 40])
def test_shared_prompt_alone_triggers_no_match_or_verification(own_words, monkeypatch):
    rng, verify_calls = random.Random(own_words), []
    prompt = generate_text(rng, 16)
    items = [f"{prompt} {generate_text(rng, own_words)}" for _ in range(4000)]
    index = SegmentIndex(
        pa.table({"item_id": range(4000), "text": items}), error_percent=20
    )
    monkeypatch.setattr(
        decontamination,
        "closest_end",
        lambda *args: verify_calls.append(args) or closest_end(*args),
    )
    assert index.search(
        pa.array([f"{generate_text(rng, 100)} {prompt} {generate_text(rng, 100)}"])
    ).to_pylist() == [[]]
    assert not verify_calls

    for item_id in range(20):
        words = items[item_id].split()
        for position in rng.sample(
            range(len(words) - own_words * (1 + item_id % 2), len(words)),
            len(words) // 5,
        ):
            words[position] = "changed"
        (matches,) = index.search(pa.array([" ".join(words)])).to_pylist()
        assert [(match["item_id"], match["rule"]) for match in matches] == [
            (item_id, "budget")
        ]


def test_contamination_query_matches_brute_force(spark, corpus, database):
    def fetch_tokenized_texts(query):
        return {
            key: re.findall(r"[^\W_]+", text.lower())
            for key, text in database.sql(query).fetchall()
        }

    def index_ngrams(words, length):
        return {
            tuple(words[start : start + length]): start
            for start in range(len(words) - length + 1)
        }

    items = fetch_tokenized_texts("SELECT item_id, text FROM benchmark")
    expected = set()
    item_4grams = {item_id: index_ngrams(item, 4) for item_id, item in items.items()}
    for doc_id, text in fetch_tokenized_texts(
        "SELECT doc_id, text FROM documents"
    ).items():
        doc_4grams = index_ngrams(text, 4)
        # A long item with 20% of its words edited still has at least one intact 4-gram.
        for item_id in (
            key for key in items if not doc_4grams.keys().isdisjoint(item_4grams[key])
        ):
            item = items[item_id]
            if (
                index_ngrams(item, 13).keys() & index_ngrams(text, 13)
                or min(compute_edit_distances_by_end(item, text)) <= len(item) // 5
            ):
                expected.add((doc_id, item_id))
    result = rows(queries.benchmark_contamination(spark, corpus), "doc_id", "matches")
    assert {
        (doc_id, match["item_id"])
        for doc_id, matches_json in result
        for match in json.loads(matches_json)
    } == expected
    assert expected and len(result) == 1000


@pytest.mark.parametrize("chars_per_pass", [1000, 50])
def test_edge_case_matches_are_independent_of_pass_count(spark, chars_per_pass):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, "哪一颗行星离太阳最近"),
        (3, None),
        (4, ""),
        (5, "the nine élan planets"),
    ]
    filler = generate_text(random.Random(1), 150_000)
    edited = "WHICH of the nine ÉLAN planets\nlies nearest to sun"
    records = [
        (1, None),
        (2, ""),
        (3, f"{filler} {BENCHMARK_ITEM}"),
        (4, f"😀 {edited}"),
        (5, BENCHMARK_ITEM * 2),
        (6, BENCHMARK_ITEM[:30]),
    ]
    df = make_documents_df(
        spark,
        [*records, (7, BENCHMARK_ITEM[30:]), *[(None, "问:哪一颗行星离月亮最近?")] * 2],
    )
    results = find_contamination(
        df, make_benchmark_df(spark, items), chars_per_pass=chars_per_pass
    ).collect()
    assert len(results) == 9
    assert {
        row.doc_id: [match[:4] for match in row.matches]
        for row in results
        if row.matches
    } == {
        3: [(1, 0, len(filler) + 1, len(filler) + len(BENCHMARK_ITEM))],
        4: [(1, 2, 2, 2 + len(edited)), (5, 0, 11, 32)],
        5: [(1, 0, 0, len(BENCHMARK_ITEM) - 1)],
        None: [(None, 2, 2, 12)],
    }


def test_decontaminate_preserves_clean_documents_and_handles_empty_input(spark):
    df = make_documents_df(
        spark, [(1, BENCHMARK_ITEM), (2, "clean"), (3, None)]
    ).selectExpr("*", "7 as matches")
    assert (
        rows(decontaminate(df, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])))
        == rows(df)[1:]
    )
    assert rows(decontaminate(df, make_benchmark_df(spark, []))) == rows(df)
    assert (
        rows(
            decontaminate(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
            )
        )
        == []
    )


def test_drops_document_retaining_a_line_of_its_original_match(spark):
    first = BENCHMARK_ITEM[:32]
    second = BENCHMARK_ITEM[32:]
    original_df = make_documents_df(
        spark,
        [(doc_id, f"So: {first}\n{second} Yes.") for doc_id in (1, 2, 3, None)]
        + [(4, first)],
    )
    shortened_df = make_documents_df(
        spark,
        [
            (1, f"So: {first}"),
            (2, "Yes."),
            (3, None),
            (4, first),
            (5, first),
            (None, first),
        ],
    )
    assert (
        rows(
            drop_residual_contamination(
                shortened_df,
                original_df,
                make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
            )
        )
        == rows(shortened_df)[1:]
    )
