"""Byte-level BPE encoding and decoding of columns, using a tiktoken-format rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from claimloom.llm.bpe_automata import MergeTransducer, Utf8StreamDecoder
from claimloom.llm.columns import sanitize_text
from claimloom.llm.pieces import SPLIT_PATTERN, split_texts
from claimloom.llm.tasks import (
    apply_arrow_udf,
    flatten_bytes,
    concat_lists,
    list_array,
    slice_by_size,
)
from claimloom.llm.transition_table import TransitionTable
from claimloom.llm.vocabularies import broadcast_file

# The transition table is reset at this size to bound memory use. Results are unaffected.
_MAX_TRANSITIONS = 1 << 19
_BYTES_SIDE_BY_SIDE = 1 << 19

# Longer pieces are too rare to benefit from vectorized encoding.
_MAX_VECTORIZED_LENGTH = 256

_IDS_PER_CHUNK = 1 << 14


class ByteBpe:
    """BPE column functions for one vocabulary. They operate row by row and need no shuffle."""

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        self._file = broadcast_file(spark, rank_file)
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs, without special tokens; empty if null or empty."""
        return apply_arrow_udf(self._encode, sanitize_text(text), "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to text. A null array decodes to an empty string.

        Null or unknown IDs and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        return apply_arrow_udf(self._decode, token_ids, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["token_ids", "decoded"]
            )

        return apply_arrow_udf(
            encode_and_decode,
            sanitize_text(text),
            "token_ids array<int>, decoded string",
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return _get_codec(self._file.value, self._pattern).encode_all(texts)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        codec = _get_codec(self._file.value, self._pattern)
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0))
        texts = [
            "".join(
                codec.decode(
                    np.split(ids, range(_IDS_PER_CHUNK, len(ids), _IDS_PER_CHUNK))
                )
            )
            for ids in np.split(
                id_lists.flatten().fill_null(-1).to_numpy(), end_offsets[:-1]
            )
        ]
        return pa.array(texts, pa.string())


class Codec:
    """In-process BPE encoder and decoder for one vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self._transducer = MergeTransducer(ranks)
        self._table = TransitionTable(self._transducer)
        self._vocabulary = pa.array(ranks.keys(), pa.binary())
        self._ranks = np.fromiter(ranks.values(), np.int32)
        # The extra entry after the highest rank is the fallback for out-of-range IDs.
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text], pa.string())).values.to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text, encoding each distinct piece only once."""
        pieces = split_texts(texts, self._pattern)
        dict_array = pieces.values.dictionary_encode()
        ids, indices = self._encode_pieces(dict_array.dictionary)
        return concat_lists(
            ids, indices[dict_array.indices.to_numpy()], pieces.offsets.to_numpy()
        )

    def decode(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Incrementally yield the decoded text for each chunk of IDs, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            clamped_ids = np.minimum(
                np.asarray(chunk, np.int64).view(np.uint64), unknown_id
            )
            data, _ = flatten_bytes(self._tokens.take(clamped_ids))
            yield decoder.feed(data.tobytes())
        yield decoder.close()

    def _encode_pieces(self, pieces: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ID lists and, for each piece, the index of its list."""
        # A piece in the vocabulary maps to one token, even if no merge sequence would produce it.
        vocab_idx = pc.index_in(pieces, self._vocabulary).fill_null(-1).to_numpy()
        is_token = vocab_idx >= 0
        is_short = pc.binary_length(pieces).to_numpy() <= _MAX_VECTORIZED_LENGTH
        matched_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & is_short, ~is_token & ~is_short)
        )
        long_piece_ids = [
            self._transducer.run(piece) for piece in pieces.take(long_idx).to_pylist()
        ]
        ids = [
            list_array(
                self._ranks[vocab_idx[matched_idx]], np.arange(len(matched_idx) + 1)
            ),
            *self._side_by_side(pieces.take(short_idx)),
            pa.array(long_piece_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(ids), np.concatenate(
            [matched_idx, short_idx, long_idx]
        ).argsort(kind="stable")

    def _side_by_side(self, pieces: pa.BinaryArray) -> Iterator[pa.ListArray]:
        for batch_slice in slice_by_size(pieces, _BYTES_SIDE_BY_SIDE):
            if len(self._table) >= _MAX_TRANSITIONS:
                self._table = TransitionTable(self._transducer)
            yield self._table.run(pieces[batch_slice])


# Cache one codec per worker so its computed transitions are reused across tasks.
_get_codec = lru_cache(maxsize=1)(Codec)
