"""Vectorized execution of the BPE merge transducer over a batch of pieces."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa

from claimloom.llm.bpe_automata import MergeTransducer
from claimloom.llm.tasks import flatten_bytes, concat_lists

# The input alphabet is the 256 byte values plus an end-of-piece marker.
_END, _SYMBOLS = 256, 257


class TransitionTable(dict):
    """A cache of transition ids, keyed by state and symbol.

    States also have integer ids, so a single array can track the state of every piece.
    Transitions are determinised lazily, on first lookup.
    """

    def __init__(self, transducer: MergeTransducer):
        self._transducer = transducer
        self._states = [transducer.START]
        self._state_numbers = {transducer.START: 0}
        self._targets = array("i")
        self._tokens = array("i")
        self._token_offsets = array("i", [0])

    def run(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Tokenize all pieces in lockstep, with one iteration per symbol of the longest piece."""
        data, byte_offsets = flatten_bytes(pieces)
        symbols = np.insert(data.astype(np.int16), byte_offsets[1:], _END)
        offsets = byte_offsets + np.arange(len(byte_offsets))
        transition_ids = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int32)
        while len(positions):
            current_symbols = symbols[positions]
            keys = pa.array(
                states * np.int64(_SYMBOLS) + current_symbols
            ).dictionary_encode()
            distinct_ids = map(self.__getitem__, keys.dictionary.to_numpy().tolist())
            transition_ids[positions] = np.fromiter(distinct_ids, np.int32)[
                keys.indices.to_numpy()
            ]
            positions = positions[current_symbols != _END]
            positions, states = (
                positions + 1,
                np.asarray(self._targets)[transition_ids[positions]],
            )
        emitted = pa.ListArray.from_arrays(
            np.array(self._token_offsets), np.array(self._tokens)
        )
        return concat_lists(emitted, transition_ids, offsets)

    def __missing__(self, key: int) -> int:
        state_id, symbol = divmod(key, _SYMBOLS)
        transducer = self._transducer
        state = self._states[state_id]
        if symbol == _END:
            target = transducer.START
            tokens = transducer.finish(state)
        else:
            target, tokens = transducer.determinise(state, symbol)
        if target not in self._state_numbers:
            self._state_numbers[target] = len(self._states)
            self._states.append(target)
        self._targets.append(self._state_numbers[target])
        self._tokens.extend(tokens)
        self._token_offsets.append(len(self._tokens))
        return self.setdefault(key, len(self))
