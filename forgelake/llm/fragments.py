"""Split texts at boundaries a byte-level tokenizer never merges across, so each distinct fragment is encoded once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelake.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

# The regex that a byte-level pre-tokenizer uses to split text.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def encode_by_fragment(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids, calling ``encode`` only on the distinct fragments. Texts must not be null."""
    data = flatten_bytes(texts)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    split_offsets = _find_safe_split_offsets(data, text_offsets)
    fragments = to_binary_array(data, split_offsets).dictionary_encode()
    token_ids = encode(fragments.dictionary).take(fragments.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(np.searchsorted(split_offsets, text_offsets)),
        token_ids.values,
    )


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at which a match of the split pattern always ends, regardless of the surrounding context.

    These lie before a space that precedes a visible character, and between an ASCII letter and an ASCII character
    below ``A``, such as a digit, a period or a newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = data > ord(" ")
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    lowercased = data[:-1] | 0x20
    is_boundary[1:-1] |= (
        (lowercased >= ord("a")) & (lowercased <= ord("z")) & (data[1:] < ord("A"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
