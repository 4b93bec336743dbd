"""Vectorised pre-tokenization: split a batch of texts into words for byte-level vocabularies.

The words are the matches of ``RANK_FILE_PATTERN``: contractions; runs of letters, digits or other
symbols with their leading space; and any remaining whitespace.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from patronage.llm import ragged
from patronage.llm.words import Words, encode_utf8

_SIGN, _LETTER, _DIGIT, _BLANK = range(4)
# Suffixes that form a word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split(texts: pa.Array) -> Words:
    """Split texts into contiguous words. A null text yields no words."""
    decoded = [text.decode(errors="replace") for text in encode_utf8(texts)]
    joined = "".join(decoded)
    text_bounds = ragged.lengths_to_bounds(np.fromiter(map(len, decoded), np.int64))
    code_points = np.frombuffer(f"{joined}\0".encode("utf-32-le"), "<u4")
    starts = np.flatnonzero(_word_starts(code_points, text_bounds))
    data = joined.encode() + b" " * 8
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    word_bounds = byte_offsets[starts]
    return Words(
        data,
        word_bounds[:-1],
        word_bounds[1:],
        np.searchsorted(starts, text_bounds),
        byte_offsets[text_bounds],
    )


def _word_starts(code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of word starts for texts at ``text_bounds``. The last code point is a sentinel."""
    char_classes = _kinds().take(code_points)
    is_text_start = np.zeros(len(char_classes), bool)
    is_text_start[text_bounds] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before other text; if it is a space, attach it to that text.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


@cache
def _kinds() -> np.ndarray:
    """Return the character class of each code point, using ``tiktoken``'s own Unicode tables.

    A single-byte encoding drops anything its pattern does not match, so an encode/decode round trip
    leaves only the members of that class.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    ranks = {bytes([n]): n for n in range(256)}
    char_classes = np.full(0x110000, _SIGN, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, encoding.decode(encoding.encode_ordinary(all_chars))))
        ] = char_class
    return char_classes
