"""Pre-tokenisation: split texts into words that a byte-level vocabulary encodes separately."""

import numpy as np
import pyarrow as pa
import regex

from sectorsift.functions.arrow import code_points
from sectorsift.llm.arrays import to_list_array, to_binary_array, bytes_of
from sectorsift.llm.vocabulary import SPLIT_PATTERN

_CHAR_CLASS_PATTERN = r"(\p{L})|(\p{N})|(\s)|(?s:(.))"
_WHITE_SPACE_CLASS = 3
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def split_words(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8, or an empty list for a null text.

    Matches of the default pattern cover the whole text, and their boundaries depend only on nearby
    characters. That case is therefore vectorised, avoiding a Python object per match.
    """
    texts = texts.fill_null("")
    if pattern != SPLIT_PATTERN:
        split = regex.compile(pattern).findall
        return pa.array(
            [split(text) for text in texts.to_pylist()], pa.list_(pa.binary())
        )

    data, text_offsets = bytes_of(texts.cast(pa.string()))
    word_offsets = np.flatnonzero(_word_start_mask(data, text_offsets))
    return to_list_array(
        to_binary_array(data, word_offsets), word_offsets.searchsorted(text_offsets)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the ``_CHAR_CLASS_PATTERN`` group number that matches its character."""
    match = regex.compile(_CHAR_CLASS_PATTERN).match
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = code_points(data[non_ascii].tobytes().decode())
    lookup = np.zeros(codes.max(initial=0xFF) + 1, np.uint8)
    used_codes = [*range(0x80), *np.flatnonzero(np.bincount(codes)).tolist()]
    lookup[used_codes] = [match(chr(code)).lastindex for code in used_codes]
    classes = lookup.take(data)
    classes[non_ascii] = lookup[codes].repeat(2 + (codes >= 0x800) + (codes >= 0x10000))
    return classes


def _word_start_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Mark each word's first byte and the buffer end, for texts delimited by ``text_offsets``."""
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word is split off; a plain space prefixes the word.
    last_space = np.flatnonzero(
        (classes == _WHITE_SPACE_CLASS) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] >> 6 == 2).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start
