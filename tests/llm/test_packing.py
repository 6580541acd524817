"""Test token IDs against the ``tokenizers`` library and check that packed chunks reassemble into their documents."""

import json
import os
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelake.llm import queries
from forgelake.llm.corpus import TOKENIZER_NAME, default_tokenizer_file
from forgelake.llm.packing import pack_documents
from forgelake.llm.token_ids import WordEncoder
from tests.llm.samples import make_documents_df
from tests.samples import rows

TOKENIZER_DEFINITION = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME).read_text(
    encoding="utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = WordEncoder(TOKENIZER_DEFINITION)

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x00\x1c\x85\xa0\u2003\u3000.,'<>|1é語😀",
    *("'s", "'ll", "the", "Word", "<|endoftext|>", "< cut>"),
]


def get_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_encoding(texts):
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts, pa.string()))] == [
        get_token_ids(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert_matches_reference_encoding(texts)


def test_unicode_and_long_fragments_match_reference_tokenizer():
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_encoding(
        [
            "".join(f" {chr(code_point)}'s" for code_point in code_points),
            " " * 50_000 + "x",
            "ab" * 20_000,
            "",
        ]
    )


def test_peak_memory_is_bounded_with_long_fragment_and_special_token():
    text = "Some words. " * 100_000 + "x" * 20_000 + "<|endoftext|> end"
    encoder = WordEncoder(TOKENIZER_DEFINITION)
    encoder.encode(pa.array([text[-30_000:]]))
    tracemalloc.start()
    (ids,) = encoder.encode(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 15 * len(text) and "_tokenizer" not in vars(encoder)
    assert ids.tolist() == get_token_ids("Some words.") + get_token_ids(
        " Some words."
    ) * 99_999 + get_token_ids(text[1_199_999:])


def test_encoder_respects_custom_tokenizer_normalizer():
    lowercase_definition = json.dumps(
        json.loads(TOKENIZER_DEFINITION) | {"normalizer": {"type": "Lowercase"}}
    )
    (ids,) = WordEncoder(lowercase_definition).encode(pa.array(["Some WORDS"]))
    assert ids.tolist() == get_token_ids("some words")


def test_packing_query_covers_every_token_of_every_document(spark, corpus, database):
    chunks_by_doc = defaultdict(list)
    result = rows(queries.packed_pieces(spark, corpus))
    for doc_id, *chunk in result:
        chunks_by_doc[doc_id].append(chunk)
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        ids = np.array([*get_token_ids(text), 1], "<u4")
        next_start = 0
        for start, length, checksum, doc_tokens, _, offset, bucket in chunks_by_doc.pop(
            doc_id
        ):
            assert (start, length, doc_tokens, offset) == (
                next_start,
                2**bucket,
                len(ids),
                0,
            ) and length <= 2048
            assert checksum == zlib.crc32(ids[start : start + length])
            next_start += length
        assert next_start == len(ids)
    assert not chunks_by_doc and len({row[5] for row in result}) == len(result)


def test_edge_cases_split_into_power_of_two_chunks_regardless_of_partitioning(spark):
    records = [
        (1, None),
        (2, ""),
        (3, " a" * 22),
        (3, " a" * 22),
        (None, " a"),
        (4, " a" * 299_999),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, records),
        default_tokenizer_file(),
        end_id=7,
        max_length=8,
    )
    chunks = rows(packed_df, "doc_id", "start", "ids")
    (token_id,) = get_token_ids(" a")
    short_doc_chunks = [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in chunks
        if doc_id != 4
    ]
    duplicate_chunks = [
        (3, 0, [token_id] * 8),
        (3, 8, [token_id] * 8),
        (3, 16, [token_id] * 4),
        (3, 20, [token_id] * 2),
        (3, 22, [7]),
    ] * 2
    assert short_doc_chunks == [
        (1, 0, [7]),
        (2, 0, [7]),
        *sorted(duplicate_chunks),
        (None, 0, [token_id, 7]),
    ]
    assert len(chunks) - len(short_doc_chunks) == 300_000 // 8

    sequences = rows(packed_df, "sequence_id", "length", "doc_id", "start")
    assert len({row[0] for row in sequences}) == len(sequences)
    assert [row[1] for row in sequences] == sorted(row[1] for row in sequences)
    repacked_df = pack_documents(
        make_documents_df(spark, records[::-1]).coalesce(1),
        default_tokenizer_file(),
        end_id=7,
        max_length=8,
    )
    assert rows(repacked_df, "sequence_id", "length", "doc_id", "start") == sequences


def test_empty_input_returns_no_sequences_and_invalid_max_length_raises(spark):
    assert (
        rows(
            pack_documents(
                make_documents_df(spark, []), default_tokenizer_file(), end_id=1
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            make_documents_df(spark, []),
            default_tokenizer_file(),
            end_id=1,
            max_length=1000,
        )
