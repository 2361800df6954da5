"""Batch pre-tokenization for byte-level BPE, which applies merges within each pre-token.

The standard pattern only depends on whether each character is a letter, a number or whitespace.
Matching can therefore be vectorized over a batch, without creating a Python object per match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fieldlake.llm.words import to_list_array, counts_to_offsets

# The published split pattern of the GPT-2 family of vocabularies, and the contractions in it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Maps each text to its list of UTF-8 encoded pre-tokens.
Splitter = Callable[[pa.Array], pa.ListArray]


def _slice_utf8(content: bytes, starts: np.ndarray) -> pa.Array:
    """Split UTF-8 ``content`` into slices that begin at the character indices in ``starts``."""
    lead_byte_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(lead_byte_offsets[starts], len(content)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    text = code_points.tobytes().decode("utf-32-le")
    characters = _slice_utf8(text.encode(), np.arange(len(text))).cast(pa.string())
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    char_classes[code_points[pc.utf8_is_alpha(characters)]] = _LETTER
    char_classes[code_points[pc.utf8_is_numeric(characters)]] = _NUMBER
    char_classes[list(map(ord, regex.findall(r"\s", text)))] = _SPACE
    return char_classes


def _split_by_char_class(kind_of: np.ndarray, texts: pa.Array) -> pa.ListArray:
    content = b"".join(texts.cast(pa.large_binary()).to_pylist())
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
    text_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    char_classes = kind_of.take(code_points)
    continues_text = np.ones(len(code_points) + 1, bool)
    continues_text[text_starts] = False
    is_boundary = ~continues_text
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, it prefixes the next token.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & continues_text[1:-1]
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[continues_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    starts = np.flatnonzero(is_boundary[:-1])
    return to_list_array(
        np.searchsorted(starts, text_starts), _slice_utf8(content, starts)
    )


def _split_by_pattern(pattern: str, texts: pa.Array) -> pa.ListArray:
    matches = map(regex.compile(pattern).findall, texts.to_pylist())
    return pa.array(list(matches), pa.list_(pa.binary()))


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that finds all matches of ``pattern`` in each text.

    The pattern must have no capture groups, and the texts must not be null.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _build_char_class_table())
    return partial(_split_by_pattern, pattern)
