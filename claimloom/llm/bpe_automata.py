"""State machines for byte-level BPE: encoding bytes to tokens and decoding bytes to text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

Tokens = tuple[int, ...]

_NO_MERGE = float("inf")


class MergeTransducer:
    """A deterministic transducer that reads bytes and emits the same tokens as BPE merging.

    A state holds the pending bytes: those read but not yet emitted. Any token extending past them
    must start at a suffix that is also a token prefix, and the bytes before a token boundary merge
    independently of what follows. Each candidate boundary is therefore one path of a
    nondeterministic automaton. A transition emits the common token prefix of all active paths, so
    the lookahead depends on the vocabulary rather than the input length.

    Transitions are computed lazily and stored in an LRU cache of size ``max_transitions``, which
    bounds memory use without affecting results.
    """

    START = b""

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 1 << 18):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self.step = lru_cache(max_transitions)(self.determinise)
        self.finish = lru_cache(max_transitions // 2)(self._merge)

    def run(self, data: bytes) -> list[int]:
        state, step, tokens = self.START, self.step, []
        for byte in data:
            state, emitted = step(state, byte)
            tokens += emitted
        tokens += self.finish(state)
        return tokens

    def determinise(self, state: bytes, byte: int) -> tuple[bytes, Tokens]:
        """Return the next state and the tokens that further input cannot change."""
        pending = state + bytes([byte])
        paths = [
            self.finish(pending[:boundary])
            for boundary in range(len(pending))
            if pending[boundary:] in self._beginnings
        ]
        if () in paths:
            return pending, ()
        tokens = self.finish(pending)
        prefix_len = len(tokens)
        for path in paths:
            while path[:prefix_len] != tokens[:prefix_len]:
                prefix_len -= 1
        return (
            pending[sum(map(self._sizes.get, tokens[:prefix_len])) :],
            tokens[:prefix_len],
        )

    def _merge(self, state: bytes) -> Tokens:
        """Return the tokens for the pending bytes at end of input."""
        return tuple(map(self._ranks.get, self._merged_parts(state)))

    def _merged_parts(self, data: bytes) -> list[bytes]:
        """Merge adjacent pairs until none forms a token: lowest rank first, leftmost on ties."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts


# Well-formed multi-byte UTF-8 sequences: the lead byte range, then each continuation byte range.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION_BYTES),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), _CONTINUATION_BYTES),
    (range(0xE1, 0xED), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xED, 0xEE), range(0x80, 0xA0), _CONTINUATION_BYTES),
    (range(0xEE, 0xF0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF0, 0xF1), range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF1, 0xF4), _CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF4, 0xF5), range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: tuple(continuations)
    for lead, *continuations in _UTF8_SEQUENCES
    for byte in lead
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that buffers an incomplete trailing character.

    The state is the expected ranges of the next bytes. Regardless of chunk boundaries, the output
    matches decoding all the bytes at once, with U+FFFD for each ill-formed sequence.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        expected: tuple[range, ...] = ()
        pending_len = 0
        # UTF-8 is self-synchronising, so the trailing bytes alone determine the final state.
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                pending_len = pending_len + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                pending_len = 1
        complete_len = len(data) - pending_len if expected else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
