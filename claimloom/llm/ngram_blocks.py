"""Store tokenized documents in blocks, so each word and n-gram is looked up once per block."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from claimloom.llm.array_files import ArrayFile, write_arrays
from claimloom.llm.ngram_shards import END_HASH, Shards, distinct_rows
from claimloom.llm.parcels import decode_varints, encode_varints
from claimloom.llm.tasks import Batches, lengths_to_offsets, slice_by_size

BLOCK_SCHEMA = "block bigint, n_docs bigint, n_tokens bigint"

# A block's vocabulary is sorted by hash, which puts the end token first.
_END_TOKEN_INDEX = 0


@dataclass(frozen=True)
class Block:
    """The files for a batch of whole documents. Tokens are indices into the block's vocabulary."""

    uri: str
    number: int

    def save(self, part: str, **arrays: np.ndarray) -> None:
        write_arrays(
            self._file(part), {name: encode_varints(v)[0] for name, v in arrays.items()}
        )

    def load(self, part: str, name: str) -> np.ndarray:
        return decode_varints(ArrayFile(self._file(part))[name])

    def save_doc_ids(self, doc_ids: pa.Array) -> None:
        write_arrays(self._file("docs"), {"ids": doc_ids})

    def doc_ids(self) -> pa.Array:
        return ArrayFile(self._file("docs")).arrow("ids")

    def word_hashes(self) -> np.ndarray:
        return np.cumsum(self.load("text", "hash_gaps"))

    def ngrams(
        self, order: int, shards: Shards
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams' shard ids and word ids, and each token's n-gram index.

        The n-grams are sorted by shard.
        """
        tokens = self.load("text", "tokens")
        lengths = self.load("text", "lengths")
        columns = [tokens]
        doc_starts = lengths_to_offsets(lengths)[:-1]
        for _ in range(order - 1):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][doc_starts] = _END_TOKEN_INDEX
        distinct, ngram_indices = distinct_rows(columns)
        ids = self.load("vocabulary", "ids")
        ngrams = [ids[column] for column in distinct]
        shard_ids = shards.of_ngrams(ngrams)
        sort_order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shards.count)), kind="stable"
        )
        inverse = np.empty_like(sort_order)
        inverse[sort_order] = np.arange(len(sort_order))
        return (
            shard_ids[sort_order],
            [column[sort_order] for column in ngrams],
            inverse[ngram_indices],
        )

    def _file(self, part: str) -> str:
        return f"{self.uri}/{self.number:016x}-{part}.arrow"


def iter_blocks(uri: str, batches: Batches) -> Iterator[Block]:
    return (
        Block(uri, block_id)
        for batch in batches
        for block_id in batch["block"].to_pylist()
    )


def write_blocks(uri: str, batches: Batches, block_bytes: int) -> Batches:
    """Tokenize batches of ``id`` and ``text`` into blocks, yielding a ``BLOCK_SCHEMA`` row for each.

    Every task attempt generates new block ids, so only blocks in the committed output are valid.
    """
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], block_bytes):
            block = Block(uri, secrets.randbits(63))
            hashes, tokens, lengths = _tokenize(batch["text"][row_slice])
            block.save_doc_ids(batch["id"][row_slice])
            block.save(
                "text",
                hash_gaps=np.diff(hashes, prepend=0),
                tokens=tokens,
                lengths=lengths,
            )
            entry = {
                "block": block.number,
                "n_docs": len(lengths),
                "n_tokens": len(tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct 63-bit word hashes, all tokens, and each text's token count."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = split_texts.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) >> 1
    # Leading or trailing whitespace produces an empty string, which must not count as a word.
    word_hashes[pc.binary_length(encoded.dictionary).to_numpy() == 0] = END_HASH
    hashes, inverse = np.unique(
        np.append(word_hashes.view(np.int64), END_HASH), return_inverse=True
    )
    tokens = inverse[encoded.indices.to_numpy()]
    is_word = tokens != _END_TOKEN_INDEX
    doc_offsets = lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    return (
        hashes,
        np.insert(tokens[is_word], doc_offsets[1:], _END_TOKEN_INDEX),
        np.diff(doc_offsets) + 1,
    )
