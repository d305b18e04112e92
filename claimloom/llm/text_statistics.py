"""Language-agnostic document statistics that distinguish prose from low-quality text."""

from __future__ import annotations

import math
import operator
import sys
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = _KINDS = range(6)

# Punctuation characters found in ordinary sentences.
_PUNCTUATION = ".,;:'\"()-‘’“”、。"
_SHORT_WORD_LENGTH = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, transformed to be closer to normally distributed.

    Sizes are log-transformed. Ratios use the arcsine square root transform, which stabilises their
    variance and, unlike log-odds, stays finite at 0 and 1. An empty text yields all zeros.
    """
    rows = []
    for text in texts.to_pylist():
        sizes, ratios = _measure_text(text)
        arcsine_ratios = [
            math.asin(math.sqrt(count / (total or 1)))
            for count, total in ratios.values()
        ]
        rows.append([*map(math.log1p, sizes.values()), *arcsine_ratios])
    return np.array(rows)


def _measure_text(text: str) -> tuple[dict[str, float], dict[str, tuple[int, int]]]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        _code_point_classes()[code_points], minlength=len(_KINDS)
    ).tolist()
    words = text.split()
    n_words = len(words)
    word_counts = Counter(words)
    n_non_space = len(text) - class_counts[_SPACE]
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    n_trigrams = max(n_words - 2, 0)
    sizes = {"words": n_words, "word length": n_non_space / (n_words or 1)}
    ratios = {
        "capitals": (class_counts[_UPPER], class_counts[_UPPER] + class_counts[_LOWER]),
        "digits": (class_counts[_DIGIT], n_non_space),
        "punctuation": (class_counts[_STOP], n_non_space),
        "symbols": (class_counts[_SYMBOL], n_non_space),
        "short words": (np.count_nonzero(lengths <= _SHORT_WORD_LENGTH), n_words),
        "distinct words": (len(word_counts), n_words),
        "commonest word": (max(word_counts.values(), default=0), n_words),
        "doubled words": (sum(map(operator.eq, words, words[1:])), n_words),
        "repeated triples": (
            n_trigrams - len(set(zip(words, words[1:], words[2:]))),
            n_trigrams,
        ),
    }
    return sizes, ratios


@cache
def _code_point_classes() -> np.ndarray:
    def classify_char(char: str) -> int:
        if char.isspace():
            return _SPACE
        if char.isalpha() or unicodedata.category(char).startswith("M"):
            return _UPPER if char.isupper() else _LOWER
        return (
            _DIGIT if char.isnumeric() else _STOP if char in _PUNCTUATION else _SYMBOL
        )

    # Only the first four Unicode planes contain letters or digits.
    char_classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    char_classes[: 4 << 16] = [
        classify_char(chr(code_point)) for code_point in range(4 << 16)
    ]
    return char_classes
