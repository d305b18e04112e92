"""Bit packing of fixed-width unsigned integers into 64-bit words, least significant bit first."""

from __future__ import annotations

import numpy as np

# A group of this many values ends on a word boundary for any bit width.
_GROUP_SIZE = 64


def min_bit_width(cardinality: int) -> int:
    """Return the minimum bit width (at least 1) for values below ``cardinality``."""
    return max(1, (cardinality - 1).bit_length())


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack ``values`` into words, padded to a full group plus one extra word for :func:`take`."""
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << width:
        raise ValueError(f"a value does not fit into {width} bits")
    groups = np.zeros((-(-len(values) // _GROUP_SIZE), _GROUP_SIZE), np.uint64)
    groups.reshape(-1)[: len(values)] = values
    words = np.zeros((width, len(groups)), np.uint64)
    for lane, lane_values in enumerate(groups.T.copy()):
        word_index, shift = divmod(lane * width, 64)
        words[word_index] |= lane_values << shift
        if shift + width > 64:
            words[word_index + 1] |= lane_values >> (64 - shift)
    return np.append(words.T, np.uint64(0))


def unpack(packed: np.ndarray, width: int, count: int, dtype=np.int64) -> np.ndarray:
    """Unpack the first ``count`` values, vectorizing each lane's shift and mask across groups."""
    num_groups = -(-count // _GROUP_SIZE)
    words = packed[: num_groups * width].reshape(num_groups, width).T.copy()
    lanes = np.empty((_GROUP_SIZE, num_groups), dtype)
    for lane in range(_GROUP_SIZE):
        word_index, shift = divmod(lane * width, 64)
        bits = words[word_index] >> shift
        if shift + width > 64:
            bits |= words[word_index + 1] << (64 - shift)
        lanes[lane] = bits & np.uint64((1 << width) - 1)
    return lanes.T.reshape(-1)[:count]


def take(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, reading at most two words per value."""
    bit_offset = indices * width
    word_index = bit_offset >> 6
    shift = (bit_offset & 63).astype(np.uint64)
    # Shift in two steps because a single shift by 64 bits is undefined.
    bits = packed[word_index] >> shift | packed[word_index + 1] << 1 << (63 - shift)
    return (bits & np.uint64((1 << width) - 1)).view(np.int64)
