"""Test byte-pair encoding against ``tiktoken`` and round-trip decoding. The small vocabularies are synthetic."""

import os
import random
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import queries
from forgelake.llm.byte_pairs import BytePairCodec
from forgelake.llm.corpus import RANKS_NAME
from forgelake.llm.fragments import SPLIT_PATTERN
from forgelake.llm.rank_queue import RankBitmap
from forgelake.sources.literals import create_literal_df
from tests.llm.samples import make_documents_df
from tests.llm.test_packing import EDGE_CASE_FRAGMENTS
from tests.samples import rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def read_ranks(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_text().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def build_encoders(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec(ranks), reference


CODEC, LIBRARY = build_encoders(read_ranks(RANKS_NAME))


def assert_matches_reference_encoding(texts, codec=CODEC, reference=LIBRARY):
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("size", [1, 64, 65, 300_000])
def test_bitmap_pops_lowest_rank(size):
    rng = random.Random(size)
    bitmap = RankBitmap(size)
    members = set()
    for _ in range(3000):
        if members and rng.random() < 0.45:
            members.remove(lowest := min(members))
            assert bitmap.pop_lowest() == lowest
        else:
            members.add(rank := rng.choice([0, size - 1, rng.randrange(size)]))
            bitmap.add(rank)
        assert bool(bitmap) == bool(members)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=8,
    )
)
def test_token_ids_match_tiktoken(texts):
    assert_matches_reference_encoding(texts)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=25, unique=True),
    st.lists(st.text("ab", max_size=40), max_size=6),
)
def test_arbitrary_rank_order_matches_tiktoken(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    assert_matches_reference_encoding(
        [*texts, "ab" * 9, "a" * 19], *build_encoders(ranks)
    )


@pytest.mark.parametrize("name", [RANKS_NAME, "byte_bpe_multi_50k.tiktoken"])
def test_all_unicode_scripts_match_tiktoken(name):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_encoding(
        ["".join(f" {chr(code_point)}'s" for code_point in code_points)],
        *build_encoders(read_ranks(name)),
    )


def test_huge_pre_token_pops_each_rank_only_once(monkeypatch):
    rng = random.Random(1)
    popped_ranks = []
    pop_lowest = RankBitmap.pop_lowest
    letters = "".join(rng.choices("etaoinshr", k=1_000_000))
    assert_matches_reference_encoding(
        [letters[:30_000], "a" * 30_001, "-" * 20_003 + "=-" * 3000, " " * 9000 + "x"]
    )
    monkeypatch.setattr(
        RankBitmap,
        "pop_lowest",
        lambda bitmap: popped_ranks.append(pop_lowest(bitmap)) or popped_ranks[-1],
    )
    assert CODEC.decode_ids(CODEC.encode_texts(pa.array([letters]))).to_pylist() == [
        letters.encode()
    ]
    assert popped_ranks == sorted(set(popped_ranks))


@pytest.mark.parametrize(
    ("tokens", "unit"),
    [
        (["abc", "ab"], "abc"),
        (["cab", "ab"], "cab"),
        (["aaaa", "aa"], "a"),
        (["cabcc", "abcc", "abc", "ab"], "cabcc"),
    ],
)
def test_rank_lowering_merges_do_not_requeue_long_pre_token(monkeypatch, tokens, unit):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    popped_ranks = []
    pop_lowest = RankBitmap.pop_lowest
    monkeypatch.setattr(
        RankBitmap,
        "pop_lowest",
        lambda bitmap: popped_ranks.append(pop_lowest(bitmap)) or popped_ranks[-1],
    )
    assert_matches_reference_encoding([unit * 3001], *build_encoders(ranks))
    assert popped_ranks == sorted(set(popped_ranks))


def test_real_vocabulary_with_shuffled_ranks_matches_tiktoken(database):
    tokens = list(read_ranks(RANKS_NAME))
    random.Random(2).shuffle(tokens)
    texts = [
        text or "" for (text,) in database.sql("SELECT text FROM documents").fetchall()
    ]
    assert_matches_reference_encoding(
        texts, *build_encoders({token: rank for rank, token in enumerate(tokens)})
    )


def test_query_returns_digests_for_every_document(spark, corpus, database):
    expected = []
    for doc_id, text in database.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        ids = LIBRARY.encode_ordinary(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.byte_pair_digests(spark, corpus)) == expected


def test_round_trip_preserves_edge_case_rows(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "<|endoftext|> é" * 200_000),
        (None, " "),
    ]
    df = make_documents_df(spark, records).selectExpr("*", "1 as ids", "2 as decoded")
    expected = [
        (doc_id, LIBRARY.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in records
    ]
    for result in (CODEC.round_trip(df), CODEC.decode(CODEC.encode(df))):
        assert rows(result, "doc_id", "ids", "decoded", "_work") == expected
    assert rows(CODEC.round_trip(make_documents_df(spark, []))) == []


def test_invalid_token_ids_decode_to_null(spark):
    partial_char_id = LIBRARY.encode_single_token(b"\xc3")
    id_lists = [None, [], [partial_char_id], [64, None], [64, 50_256], [-1], [1 << 40]]
    decoded = CODEC.decode(
        create_literal_df(
            spark, enumerate(id_lists), "number int, ids array<long>"
        ).coalesce(1)
    )
    assert [content for _, content in rows(decoded, "number", "decoded")] == [
        None,
        b"",
        b"\xc3",
        *[None] * 4,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
