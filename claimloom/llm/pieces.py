"""Pre-tokenization: split texts into the pieces within which byte-level BPE applies merges.

Characters are classified by the Unicode tables of the tokenizer libraries. The tables in ``regex``
can be years newer, so it could treat a character as a letter and extend a word where those
libraries start a new piece. Such characters are treated as unassigned.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from claimloom.llm.tasks import binary_array, flatten_bytes, list_array

# GPT-2 style pre-tokenization pattern. Matches contractions, words, numbers, other characters and
# whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes used in SPLIT_PATTERN.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)

# A code point that no version of Unicode will ever assign.
_NONCHARACTER = chr(0xFFFF)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the bytes of every match of ``pattern`` in each text. Texts must not be null.

    The default pattern is vectorised across all texts; other patterns run one text at a time.
    """
    if pattern != SPLIT_PATTERN:
        matches = [_find_matches(text, pattern) for text in texts.to_pylist()]
        return pa.array(matches, pa.list_(pa.binary()))
    data, text_offsets = flatten_bytes(texts)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    boundaries = char_offsets[
        _find_piece_boundaries(code_points, char_offsets.searchsorted(text_offsets))
    ]
    return list_array(
        binary_array(data, boundaries), boundaries.searchsorted(text_offsets)
    )


def _find_piece_boundaries(
    code_points: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return each piece's start index in the concatenated code points, plus the final end index."""
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_boundaries] = True
    char_classes = _code_point_classes()[code_points]
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it
    # becomes the prefix of the next piece.
    is_space = char_classes == _BLANK
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)


def _find_matches(text: str, pattern: str) -> list[bytes]:
    matches = regex.finditer(pattern, text.translate(_build_unassigned_translation()))
    return [text[match.start() : match.end()].encode() for match in matches]


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = _all_code_points()
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    char_classes[list(_build_unassigned_translation())] = _OTHER
    return char_classes


@cache
def _build_unassigned_translation() -> dict[int, str]:
    """Map code points assigned in ``regex`` but not in ``tokenizers`` to a noncharacter."""
    assigned = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", _all_code_points())
    newly_assigned = Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned)
    return dict.fromkeys(map(ord, newly_assigned), _NONCHARACTER)


def _all_code_points() -> str:
    return str(np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "surrogatepass")
