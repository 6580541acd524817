"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as ``tiktoken``.

Documents are never shuffled. Each task splits a batch of texts at word boundaries, merges the distinct pre-tokens
using a single rank queue, and restores the original order of the ids with Arrow.
"""

import re
import sys
from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from forgelake.llm.arrays import to_list_array
from forgelake.llm.fragments import SPLIT_PATTERN, encode_by_fragment
from forgelake.llm.frames import with_struct_fields
from forgelake.llm.rank_queue import MergeTable
from forgelake.llm.tasks import map_texts, ship_package

# A slice needs one merge step per rank that occurs in it, so larger slices need fewer steps per byte.
_SLICE_BYTES = 16 << 20


class BytePairCodec:
    """A byte-level BPE codec that uses each token's rank as its id. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merges = MergeTable(ranks)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self._merges.size)), pa.binary()
        )
        self._splitter = _splitter()

    @classmethod
    def load(cls, spark: SparkSession, ranks_file: str) -> Self:
        """Load a ranks file (one base64 token and its rank per line) from any location Spark can read."""
        lines = spark.read.text(ranks_file, wholetext=True).first().value.splitlines()
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in map(str.split, filter(None, lines))
            }
        )

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Tokenize each full ``text`` into an ``ids`` column. Each match of the split pattern is merged independently.

        Null or empty texts produce no ids. Texts and pre-tokens have no length limit and use proportional memory.
        Invalid UTF-8 bytes are treated as U+FFFD. Rows are encoded independently, so duplicate rows and empty inputs
        are preserved. An existing ``ids`` column is overwritten and all other columns are kept.
        """
        return documents_df.withColumn(
            "ids",
            self._per_text(documents_df, BytePairCodec.encode_texts, "array<int>"),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` into a binary ``decoded`` column, which may end with an incomplete character.

        An empty list produces empty bytes. The result is null if the list is null or contains a null or unknown id.
        """
        ship_package(encoded_df.sparkSession)
        broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(self)

        def decode_batch(ids: pa.Array) -> pa.Array:
            return broadcast_codec.value.decode_ids(ids)

        return encoded_df.withColumn(
            "decoded", arrow_udf(decode_batch, "binary")("ids")
        )

    def round_trip(self, documents_df: DataFrame) -> DataFrame:
        """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""

        def encode_and_decode(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
            ids = codec.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode_ids(ids)], ["ids", "decoded"]
            )

        return with_struct_fields(
            documents_df,
            self._per_text(
                documents_df, encode_and_decode, "ids array<int>, decoded binary"
            ),
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_fragment(texts, self._encode_fragments)

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        tokens = self._tokens.take(pc.if_else(is_in_range, flat_ids, None))
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _per_text(
        self,
        documents_df: DataFrame,
        batch_fn: Callable[[Self, pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        broadcast_codec = documents_df.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            documents_df.sparkSession,
            lambda texts: batch_fn(broadcast_codec.value, texts),
            return_type,
            _SLICE_BYTES,
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments. Pre-tokens in the vocabulary map directly to their id, even if merges cannot reach it."""
        matches = (
            self._splitter.findall(fragment.decode(errors="replace"))
            for fragment in fragments.to_pylist()
        )
        fragment_pre_tokens = pa.array(
            matches, pa.list_(pa.binary()), size=len(fragments)
        )
        pre_tokens = fragment_pre_tokens.values.dictionary_encode()
        vocab_ids = pc.index_in(pre_tokens.dictionary, self._tokens)
        merged_ids = self._merges.merge(
            pc.if_else(vocab_ids.is_valid(), b"", pre_tokens.dictionary)
        )
        ids_by_pre_token = pc.if_else(
            vocab_ids.is_valid(),
            to_list_array(vocab_ids.fill_null(0), np.arange(len(vocab_ids) + 1)),
            merged_ids,
        )
        ordered_ids = ids_by_pre_token.take(pre_tokens.indices)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(fragment_pre_tokens.offsets), ordered_ids.values
        )


@cache
def _splitter() -> re.Pattern:
    """Compile the split pattern with its character classes expanded to explicit code point ranges.

    Regex engines support different Unicode versions and disagree on which new characters are letters. The
    classes are therefore derived from the ``tiktoken`` regex engine, which is used for nothing else.
    """
    letter, number, space = map(_code_point_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    expanded_classes = {
        r"[^\s\p{L}\p{N}]": f"[^{space}{letter}{number}]",
        r"\p{L}": f"[{letter}]",
        r"\p{N}": f"[{number}]",
        r"\s": f"[{space}]",
        r"\S": f"[^{space}]",
    }
    return re.compile(
        re.sub(
            "|".join(map(re.escape, expanded_classes)),
            lambda match: expanded_classes[match[0]],
            SPLIT_PATTERN,
        )
    )


def _code_point_ranges(character_class: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    code_points = np.frombuffer(
        bytes(matcher.encode_ordinary(all_characters)).decode().encode("utf-32-le"),
        "<u4",
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
