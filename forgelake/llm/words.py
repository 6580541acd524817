"""Vectorized character classification and tokenization for batches of texts."""

import sys
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import to_binary_array, hash_strings, sizes_to_offsets

# Code point ranges of kana and Han characters, which are written without spaces.
_UNSPACED_SCRIPTS = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
_END_OF_ALPHABETS = 0x20000


class CharKind(IntEnum):
    """Character classes. Values >= ``DIGIT`` are word characters, and values >= ``LETTER`` are letters."""

    SPACE = 0
    SYMBOL = 1
    DIGIT = 2
    MARK = 3
    LETTER = 4
    UNSPACED_LETTER = 5


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are code point offsets relative to the start of the word's text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@cache
def kind_table() -> np.ndarray:
    """Return a lookup table from code point to ``CharKind``."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    kinds = np.full(len(characters), CharKind.SYMBOL, np.uint8)
    kinds[np.strings.isspace(characters)] = CharKind.SPACE
    kinds[np.strings.isalnum(characters)] = CharKind.DIGIT
    kinds[np.strings.isalpha(characters)] = CharKind.LETTER
    kinds[
        [
            point
            for point in range(_END_OF_ALPHABETS)
            if unicodedata.category(chr(point))[0] == "M"
        ]
    ] = CharKind.MARK
    for first, last in _UNSPACED_SCRIPTS:
        script_kinds = kinds[first : last + 1]
        script_kinds[script_kinds == CharKind.LETTER] = CharKind.UNSPACED_LETTER
    return kinds


@cache
def lower_case_table() -> np.ndarray:
    """Return a lookup table that lowercases each code point to a single code point, preserving offsets."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_END_OF_ALPHABETS] = [
        ord(chr(point).lower()[0]) for point in range(_END_OF_ALPHABETS)
    ]
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points, with a space after each text, and the text offsets."""
    decoded = [
        text.decode(errors="replace") + " "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"), sizes_to_offsets(
        [len(text) for text in decoded]
    )


def split_words(texts: pa.Array, *, verbatim: bool) -> Words:
    """Tokenize texts into runs of letters and digits. In scripts without spaces every character is a word.

    With ``verbatim``, case is preserved and runs of symbols are words too; otherwise both are ignored.
    """
    points, text_offsets = code_points(texts)
    kinds = kind_table()[points]
    run_kinds = np.minimum(kinds, np.uint8(CharKind.DIGIT))
    is_unspaced = kinds == np.uint8(CharKind.UNSPACED_LETTER)
    is_boundary = np.ones(len(points) + 1, bool)
    is_boundary[1:-1] = (
        (run_kinds[1:] != run_kinds[:-1]) | is_unspaced[1:] | is_unspaced[:-1]
    )
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(
        run_kinds[boundaries[:-1]] >= (CharKind.SYMBOL if verbatim else CharKind.DIGIT)
    )
    hashes = hash_strings(
        to_binary_array(
            points if verbatim else lower_case_table()[points], boundaries
        ).take(runs)
    )
    starts = boundaries[runs]
    ends = boundaries[runs + 1]
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return Words(hashes, starts - text_starts, ends - text_starts, offsets)
