"""Write and query the shard files of an n-gram model.

The smoothing is interpolated absolute discounting::

    P(word | context) = share(context, word) + backoff(context) * P(word | shorter context)
    share(context, word) = (count(context, word) - discount) / count(context)
    backoff(context) = discount * distinct words after context / count(context)

Discounted probabilities (``shares``) and backoff weights are quantised to codes on a fixed
logarithmic scale, so scores do not depend on how the model is sharded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from claimloom.llm import bit_packing
from claimloom.llm.array_files import ArrayFile, write_arrays
from claimloom.llm.elias_fano import NOT_FOUND, EliasFano, Trie
from claimloom.llm.tasks import mark_run_starts

Columns = Sequence[np.ndarray]
Reader = Callable[[Columns], Columns]

# Reserved ids for out-of-vocabulary words and the end token, which also pads the start of a text.
UNKNOWN, END = 0, 1
END_HASH = 0

# Code 0 is probability 0, code 1 is probability 1, and each further code lowers log10(p) by 1/64.
_CODE_BITS, _CODES_PER_DECADE = 10, 64
IMPOSSIBLE, CERTAIN = 0, 1
PROBABILITY_BY_CODE = np.append(
    0.0, 10 ** (-np.arange(2**_CODE_BITS - 1) / _CODES_PER_DECADE)
)

# Splits of a skewed context are sized so that this many add up to the average tokens per shard.
_SPLITS_PER_SHARD = 4


def quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = CERTAIN + np.rint(-np.log10(probabilities) * _CODES_PER_DECADE).astype(
        np.int64
    )
    return np.minimum(codes, len(PROBABILITY_BY_CODE) - 1)


def distinct_rows(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and each input row's index into them."""
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) * radix >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    distinct_keys, inverse = np.unique(key, return_inverse=True)
    row_indices = np.empty(len(distinct_keys), np.int64)
    row_indices[inverse] = np.arange(len(inverse))
    return [column[row_indices] for column in columns], inverse


def hash_rows(columns: Columns) -> np.ndarray:
    """Return a non-negative hash of each row, using the multipliers and shifts of SplitMix64."""
    state = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        state += column.astype(np.uint64)
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 1).view(np.int64)


class SkewedContexts:
    """Lookup table of one order's contexts too frequent for one shard (at most four per shard)."""

    def __init__(self, uri: str):
        self._file = ArrayFile(uri)

    @staticmethod
    def write(uri: str, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        # Append a sentinel entry that provides the default for unlisted contexts.
        arrays = {
            "hashes": np.append(hashes[order], -1),
            "values": np.append(values[order], 0),
        }
        write_arrays(uri, arrays)

    def values(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value stored for each context, or 0 if the context is not skewed."""
        stored_hashes = self._file["hashes"]
        indices = stored_hashes[:-1].searchsorted(hashes)
        return self._file["values"][
            np.where(stored_hashes[indices] == hashes, indices, -1)
        ]


@dataclass(frozen=True)
class Shards:
    """A model's location and partitioning scheme, which is all a task needs to access it.

    Words are partitioned by their hash, and n-grams by the hash of their context. The n-grams of
    a skewed context are salted across a number of shards that grows with the context's count.
    """

    uri: str
    count: int
    train_tokens: int
    discount: float

    @property
    def piece_tokens(self) -> int:
        return self.train_tokens // (self.count * _SPLITS_PER_SHARD) + 1

    def file(self, order: int, part: int | str) -> str:
        return f"{self.uri}/order{order}-{part}.arrow"

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's shard id by hash range, so sorted hashes are also sorted by shard."""
        return (hashes >> 32) * self.count >> 31

    def of_ngrams(self, ngrams: Columns) -> np.ndarray:
        context_hashes = hash_rows(ngrams[:-1])
        counts = SkewedContexts(self.file(len(ngrams), "counts")).values(context_hashes)
        salt = hash_rows(ngrams[-1:]) % (counts // self.piece_tokens + 1)
        return (context_hashes % self.count + salt) % self.count

    def write_words(
        self, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Write distinct, sorted words and return their ids. Frequent words get smaller ids."""
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = np.where(hashes == END_HASH, END, ranks * self.count + shard + END + 1)
        prob_codes = quantise((counts - self.discount) / max(self.train_tokens, 1))
        packed = _packed(ids=ids, counts=counts, shares=prob_codes)
        write_arrays(self.file(1, shard), EliasFano.encode(hashes, "hashes") | packed)
        return ids

    def word_reader(self, shard: int) -> Reader:
        """Return a lookup from word hash to id, count and probability code (all 0 if unknown)."""
        file = ArrayFile(self.file(1, shard))

        def look_up(words: Columns) -> Columns:
            indices, is_known = EliasFano(file, "hashes").successor(words[0])
            nodes = np.where(is_known, indices, NOT_FOUND)
            return [
                _look_up_node_values(file, name, nodes, 0)
                for name in ("ids", "counts", "shares")
            ]

        return look_up

    def write_ngrams(
        self, shard: int, ngrams: Columns, counts: np.ndarray
    ) -> list[np.ndarray]:
        """Write distinct, sorted n-grams.

        Returns each skewed context's hash and its number of distinct successors in this shard.
        """
        is_new_context = mark_run_starts(*ngrams[:-1])
        context_indices = np.cumsum(is_new_context) - 1
        hashes = hash_rows([column[is_new_context] for column in ngrams[:-1]])
        global_counts = SkewedContexts(self.file(len(ngrams), "counts")).values(hashes)
        totals = np.maximum(np.bincount(context_indices, counts), global_counts)
        n_successors = np.bincount(context_indices)
        packed = _packed(
            shares=quantise((counts - self.discount) / totals[context_indices]),
            backoffs=quantise(self.discount * n_successors / totals),
        )
        write_arrays(self.file(len(ngrams), shard), Trie.encode(ngrams) | packed)
        return [hashes[global_counts > 0], n_successors[global_counts > 0]]

    def write_split_backoffs(
        self, order: int, hashes: np.ndarray, n_successors: np.ndarray
    ) -> None:
        """Write the backoff weights of skewed contexts, which no single shard can compute."""
        totals = SkewedContexts(self.file(order, "counts")).values(hashes)
        codes = quantise(self.discount * n_successors / totals)
        SkewedContexts.write(self.file(order, "backoffs"), hashes, codes)

    def ngram_reader(self, shard: int, order: int) -> Reader:
        """Return a lookup from an n-gram to its probability code and its context's backoff code."""
        file = ArrayFile(self.file(order, shard))
        skewed_contexts = SkewedContexts(self.file(order, "backoffs"))

        def look_up(ngrams: Columns) -> Columns:
            *_, context_nodes, leaves = Trie(file, order).walk(ngrams)
            skewed_codes = skewed_contexts.values(hash_rows(ngrams[:-1]))
            backoff_codes = np.where(
                skewed_codes > 0,
                skewed_codes,
                _look_up_node_values(file, "backoffs", context_nodes, CERTAIN),
            )
            return [
                _look_up_node_values(file, "shares", leaves, IMPOSSIBLE),
                backoff_codes,
            ]

        return look_up


def _packed(**columns: np.ndarray) -> dict[str, np.ndarray]:
    arrays = {}
    for name, values in columns.items():
        width = bit_packing.min_bit_width(int(values.max(initial=0)) + 1)
        arrays |= {
            name: bit_packing.pack(values, width),
            f"{name}.width": np.array([width]),
        }
    return arrays


def _look_up_node_values(
    file: ArrayFile, name: str, nodes: np.ndarray, default: int
) -> np.ndarray:
    values = np.full(len(nodes), default)
    is_present = nodes != NOT_FOUND
    values[is_present] = bit_packing.take(
        file[name], int(file[f"{name}.width"][0]), nodes[is_present]
    )
    return values
