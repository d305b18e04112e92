"""SimHash (Charikar, 2002): each fingerprint bit is a weighted majority vote of the term hashes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from claimloom.llm.columns import sanitize_text
from claimloom.llm.tasks import apply_arrow_udf

BITS = 64
SEED = 42

# Maps all of a text's term hashes to the hashes to include and their integer weights.
Weighting = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Small enough that the unpacked bits fit in the CPU cache and float32 weight sums stay exact.
_HASHES_PER_BATCH = 4096


def simhash(text: Column | str, shingle_size: int, weighting: Weighting) -> Column:
    """Return the 64-bit fingerprint of a text as a bigint, or 0 if it has no words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A term is ``shingle_size``
    consecutive words joined by spaces, or all the words if the text has fewer.
    """
    if shingle_size < 1:
        raise ValueError("a term needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = (
            _weighted_bit_vote(*weighting(_hash_terms(text, shingle_size)))
            for text in encoded
        )
        return pa.array(fingerprints, pa.int64())

    return apply_arrow_udf(compute_fingerprints, sanitize_text(text), "bigint")


def _hash_terms(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _weighted_bit_vote(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Combine hashes by a weighted majority vote on each bit; ties resolve to 0."""
    set_bit_weights = np.zeros(BITS)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        batch = slice(start, start + _HASHES_PER_BATCH)
        bits = np.unpackbits(hashes[batch].view(np.uint8)).reshape(-1, BITS)
        set_bit_weights += np.einsum(
            "v,vb->b", weights[batch].astype("f4"), bits.astype("f4")
        )
    unset_bit_weights = weights.sum() - set_bit_weights
    return int.from_bytes(
        np.packbits(set_bit_weights > unset_bit_weights), "little", signed=True
    )
