"""Locate and broadcast pretrained tokenizer files, and encode text with JSON tokenizers."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimloom.llm.tasks import binary_array, flatten_bytes, concat_lists, list_array

MAX_FILE_BYTES = 64 << 20

# Approximate capacity of each of the two generations in a worker's word cache.
_CACHED_WORDS = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a tokenizer file, so it only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class JsonTokenizer:
    """Encodes a column of texts with the ``tokenizers`` library, adding no special tokens.

    With ``by_word``, each distinct word is encoded once, which is several times faster. The token
    ids are unchanged only if the tokenizer splits on whitespace and discards it.

    Set ``uncased_letter_runs`` if the tokenizer also lowercases and passes each run of letters to
    its model as is. "Word", "word" and "word." then share a single merge pass and bypass the rest
    of the tokenizer pipeline.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        by_word: bool = False,
        uncased_letter_runs: bool = False,
    ):
        if uncased_letter_runs and not by_word:
            raise ValueError("uncased_letter_runs needs by_word")
        self._file = broadcast_file(spark, path)
        self._by_word = by_word
        self._letter_runs = uncased_letter_runs
        self.vocabulary_size = max(Tokenizer.from_file(path).get_vocab().values()) + 1

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        tokenizer = _load_tokenizer(self._file.value, self._letter_runs)
        texts = texts.fill_null("")
        if not self._by_word:
            return _as_id_lists(tokenizer.encode(texts.to_pylist()))
        words = pc.ascii_split_whitespace(
            _separate_punctuation(texts) if self._letter_runs else texts
        )
        dict_encoded = words.flatten().dictionary_encode()
        distinct = dict_encoded.dictionary
        if self._letter_runs:
            distinct = pc.if_else(
                pc.ascii_is_alpha(distinct), pc.ascii_lower(distinct), distinct
            )
        ids = _as_id_lists(
            tokenizer.encode_cached(distinct.to_numpy(zero_copy_only=False).tolist())
        )
        return concat_lists(
            ids, dict_encoded.indices.to_numpy(), words.offsets.to_numpy()
        )


class _LoadedTokenizer:
    """Encodes each text as a byte string of 32-bit token ids."""

    def __init__(self, definition: bytes, letter_runs: bool):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._for_letters = (
            Tokenizer(self._tokenizer.model) if letter_runs else self._tokenizer
        )
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return _encode_texts(self._tokenizer, texts)

    def encode_cached(self, words: list[str]) -> list[bytes]:
        if len(self._recent) > _CACHED_WORDS:
            self._older, self._recent = self._recent, {}
        cached_ids = list(map(self._recent.get, words))
        misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_entries = dict(zip(misses, map(self._older.get, misses)))
        uncached_words = [word for word, ids in new_entries.items() if ids is None]
        alpha_words = [
            word for word in uncached_words if word.isascii() and word.isalpha()
        ]
        new_entries.update(
            zip(alpha_words, _encode_texts(self._for_letters, alpha_words))
        )
        other_words = [word for word in uncached_words if new_entries[word] is None]
        new_entries.update(zip(other_words, self.encode(other_words)))
        self._recent.update(new_entries)
        return list(map(new_entries.get, words, cached_ids))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes, letter_runs: bool) -> _LoadedTokenizer:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _LoadedTokenizer(definition, letter_runs)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array("i", encoding.ids).tobytes() for encoding in encodings]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before every period or comma that follows a lowercase ASCII letter."""
    data, offsets = flatten_bytes(texts)
    preceding = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    positions = (
        preceding[(data[preceding] >= ord("a")) & (data[preceding] <= ord("z"))] + 1
    )
    spaced = np.insert(data, positions, ord(" "))
    return binary_array(spaced, offsets + positions.searchsorted(offsets)).view(
        pa.string()
    )


def _as_id_lists(encoded: list[bytes]) -> pa.ListArray:
    data, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
    return list_array(data.view(np.int32), offsets // 4)
