"""Elias-Fano encoded sequences, and a trie of integer tuples built on them.

The trie follows Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019). Both
support vectorized queries directly on their compressed, memory-mapped representation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from claimloom.llm import bit_packing
from claimloom.llm.tasks import lengths_to_offsets, mark_run_starts

Arrays = Mapping[str, np.ndarray]

NOT_FOUND = -1

# Select lookup table: entry 8 * byte + k is the position of the k-th set bit in that byte.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").reshape(-1)


class EliasFano:
    """Stores ``n`` sorted integers below ``u`` in about ``log2(u / n) + 2`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit
    ``(value >> width) + i`` of ``upper``. An additional rank directory stores the number of ones
    and zeros before each word of ``upper``.
    """

    def __init__(self, arrays: Arrays, name: str):
        self.size, self._width, self._last = arrays[f"{name}.shape"].tolist()
        self._lower = arrays[f"{name}.lower"]
        self._upper = arrays[f"{name}.upper"]
        self._before = {0: arrays[f"{name}.zeros"], 1: arrays[f"{name}.ones"]}

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """Encode non-negative, non-decreasing ``values`` as a set of named arrays."""
        size = len(values)
        max_value = int(values.max(initial=-1))
        width = max(1, (max_value // max(size, 1)).bit_length() - 1)
        bits = np.zeros(((max(max_value, 0) >> width) + size) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(size)] = True
        upper = np.packbits(bits, bitorder="little").view("<u8")
        ones = lengths_to_offsets(np.bitwise_count(upper))
        return {
            f"{name}.shape": np.array([size, width, max_value]),
            f"{name}.lower": bit_packing.pack(values & ((1 << width) - 1), width),
            f"{name}.upper": upper,
            f"{name}.ones": ones.astype(np.uint32),
            f"{name}.zeros": (np.arange(len(ones)) * 64 - ones).astype(np.uint32),
        }

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(1, indices) - indices) << self._width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        indices = np.full(len(targets), self.size)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(targets <= self._last)
        high = targets[active] >> self._width
        low = targets[active] & ((1 << self._width) - 1)
        # Values sharing the target's high bits lie between two zeros; binary search their low bits.
        start = np.where(
            high > 0, self._select(0, np.maximum(high - 1, 0)) - high + 1, 0
        )
        stop = self._select(0, high) - high
        while True:
            indices[active] = start
            pending = np.flatnonzero(start < stop)
            if not len(pending):
                return indices, is_match
            active = active[pending]
            low = low[pending]
            start = start[pending]
            stop = stop[pending]
            mid = (start + stop) >> 1
            mid_low = self._low_bits(mid)
            is_match[active[mid_low == low]] = True
            is_below = mid_low < low
            start = np.where(is_below, mid + 1, start)
            stop = np.where(is_below, stop, mid)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        return bit_packing.take(self._lower, self._width, indices)

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in ``upper`` of the ``bit`` (0 or 1) with each zero-based rank."""
        directory = self._before[bit]
        word = directory.searchsorted(ranks.astype(directory.dtype), "right") - 1
        bits = self._upper[word] if bit else ~self._upper[word]
        rank = (ranks - directory[word]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8):
            low_count = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            in_high_half = rank >= low_count
            shift = in_high_half * np.uint8(half)
            rank = rank - in_high_half * low_count
            offset = offset + shift
            bits = bits >> shift
        return (
            word * 64 + offset + _SELECT_IN_BYTE[(bits.view(np.int64) & 255) * 8 + rank]
        )


class Trie:
    """A trie of fixed-length tuples: one level per element, two monotone sequences per level.

    ``pointers`` holds the offset of each parent's first child. ``labels`` holds each child's
    element, offset by the last label before its sibling group. This keeps labels increasing, so a
    child can be found by a successor search relative to its context.
    """

    def __init__(self, arrays: Arrays, depth: int):
        self._levels = [
            (EliasFano(arrays, f"pointers{level}"), EliasFano(arrays, f"labels{level}"))
            for level in range(depth)
        ]

    @staticmethod
    def encode(columns: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        """Encode distinct, sorted tuples as named arrays. Nodes are numbered in sort order."""
        arrays, parents = {}, np.zeros(1, np.int64)
        for level, column in enumerate(columns):
            nodes = np.flatnonzero(mark_run_starts(*columns[: level + 1]))
            pointers = np.append(nodes.searchsorted(parents), len(nodes))
            elements = column[nodes] + 1
            gaps = np.diff(elements, prepend=0)
            first_children = pointers[pointers < len(nodes)]
            gaps[first_children] = elements[first_children]
            # The leading 0 is the base label for the first sibling group.
            arrays |= EliasFano.encode(lengths_to_offsets(gaps), f"labels{level}")
            arrays |= EliasFano.encode(pointers, f"pointers{level}")
            parents = nodes
        return arrays

    def walk(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the node that each tuple reaches at each level, or ``NOT_FOUND``."""
        path = [np.zeros(len(columns[0]), np.int64)]
        for level, column in enumerate(columns):
            # Adjacent tuples often share a prefix, so look up only the first of each run.
            first = mark_run_starts(path[-1], column)
            path.append(
                self._children(level, path[-1][first], column[first])[
                    np.cumsum(first) - 1
                ]
            )
        return path[1:]

    def _children(
        self, level: int, parents: np.ndarray, elements: np.ndarray
    ) -> np.ndarray:
        pointers, labels = self._levels[level]
        children = np.full(len(parents), NOT_FOUND)
        valid = np.flatnonzero(parents != NOT_FOUND)
        run_starts = mark_run_starts(parents[valid])
        contexts = parents[valid][run_starts]
        context_idx = np.cumsum(run_starts) - 1
        base = labels.at(pointers.at(contexts))
        end = pointers.at(contexts + 1)
        indices, is_match = labels.successor(base[context_idx] + elements[valid] + 1)
        children[valid] = np.where(
            is_match & (indices <= end[context_idx]), indices - 1, NOT_FOUND
        )
        return children
