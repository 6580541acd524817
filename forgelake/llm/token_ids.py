"""Convert texts to token ids with a byte-level BPE tokenizer file, encoding each distinct word once.

Byte-level BPE never merges across words, so texts are split at word boundaries and only distinct fragments are encoded.
Merges run in ``tiktoken`` with the file's vocabulary, while oversized fragments use the ``BytePairCodec`` rank queue.
The output matches ``tokenizers``, which is used only as a fallback for other tokenizer types.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from forgelake.llm.arrays import to_list_array
from forgelake.llm.byte_pairs import BytePairCodec
from forgelake.llm.fragments import SPLIT_PATTERN, encode_by_fragment

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# No fragment can contain this separator, because texts are split before the space in it.
_SEPARATOR = "< cut>"
_HUGE_FRAGMENT_BYTES = 10_000


class WordEncoder:
    """Text encoder built from the contents of a tokenizer JSON file. Does not add special tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self._merger = _merger(config) if _is_plain_byte_level(config) else None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return an int32 array of token ids for each text. Texts must not be null."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        if self._merger is None:
            decoded = (raw_text.decode(errors="replace") for raw_text in raw_texts)
            return [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
                )
                for text in decoded
            ]
        parts_by_text = [self._special.split(raw_text) for raw_text in raw_texts]
        ordinary_parts = pa.array(
            [part for parts in parts_by_text for part in parts[::2]], pa.large_binary()
        )
        id_lists = encode_by_fragment(ordinary_parts, self._encode_fragments)
        encoded = iter(
            np.split(id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:])
        )

        def get_token_ids(index: int, part: bytes) -> np.ndarray:
            return (
                np.array([self._special_ids[part]], np.int32)
                if index % 2
                else next(encoded)
            )

        return [
            np.concatenate([get_token_ids(*part) for part in enumerate(parts)])
            for parts in parts_by_text
        ]

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        is_oversized = pc.greater(pc.binary_length(fragments), _HUGE_FRAGMENT_BYTES)
        small_fragments = pc.if_else(is_oversized, b"", fragments).to_numpy(
            zero_copy_only=False
        )
        joined = (
            _SEPARATOR.encode().join([*small_fragments, b""]).decode(errors="replace")
        )
        ids = self._merger.encode_to_numpy(joined, allowed_special="all").view(np.int32)
        is_separator = ids == self._merger.max_token_value
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(fragments))
        encoded = to_list_array(ids[~is_separator], np.concatenate([[0], end_offsets]))
        if not is_oversized.true_count:
            return encoded
        return pc.if_else(
            is_oversized,
            self._codec.encode_texts(pc.if_else(is_oversized, fragments, b"")),
            encoded,
        )

    @cached_property
    def _codec(self) -> BytePairCodec:
        return BytePairCodec(_ranks(json.loads(self._definition)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and then applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token.get(flag)
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if model["type"] != "BPE" or config["normalizer"] or any(unsupported):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return bool(np.all(np.diff(merged_ids) > 0))


def _ranks(config: dict) -> dict[bytes, int]:
    special_ids = {token["id"] for token in config["added_tokens"]}
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=256)
    )
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if rank not in special_ids
    }


def _merger(config: dict) -> tiktoken.Encoding:
    special = {_SEPARATOR: max(config["model"]["vocab"].values()) + 1}
    return tiktoken.Encoding(
        "words",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=_ranks(config),
        special_tokens=special,
    )
