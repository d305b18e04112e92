"""A word n-gram language model that is trained on a full corpus and scores whole documents.

Nothing is pruned, so the model grows with the corpus and no task ever loads all of it. It is
partitioned into shards, each a memory-mapped Elias-Fano trie of quantised probabilities. Documents
are grouped into blocks, and Spark shuffles each block's distinct n-grams to their shards and the
lookup results back. A frequent n-gram is therefore shuffled once per block, and a skewed context
is split across shards.

Text is split on ASCII whitespace, only A to Z are lowercased, and each text gets one end token.
Words are identified by 63-bit hashes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import parcels
from claimloom.llm.columns import sanitize_text
from claimloom.llm.ngram_blocks import BLOCK_SCHEMA, Block, iter_blocks, write_blocks
from claimloom.llm.ngram_shards import (
    END,
    PROBABILITY_BY_CODE,
    Columns,
    Shards,
    SkewedContexts,
    distinct_rows,
    hash_rows,
)
from claimloom.llm.parcels import Mail
from claimloom.llm.tasks import Batches, map_batches, lengths_to_offsets
from claimloom.session import get_shuffle_partitions
from claimloom.sources.files import Location
from claimloom.sources.scratch import app_scoped_folder, materialize, scratch_folder

# Text bytes per block and training tokens per shard; each needs about 150 MB of task memory.
BLOCK_BYTES = 10 << 20
SHARD_TOKENS = 1 << 21

# This also bounds the list of skewed contexts, the only part of a model that every task reads.
MAX_SHARDS = 1 << 20

# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

# Per-shard statistics: the vocabulary size, the n-grams that become skewed contexts at the next
# order, and the number of distinct words that follow each skewed context in the shard.
_STATS_SCHEMA = "kind string, context bigint, n bigint"

# Callbacks: build a block's messages; write a shard's distinct keys and counts and yield its stats.
_MessageBuilder = Callable[[Block], pa.RecordBatch]
_ShardWriter = Callable[[int, Columns, np.ndarray], Batches]


class _Corpus(NamedTuple):
    uri: str
    blocks: DataFrame


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model of the given ``order``, with vocabulary size ``distinct_tokens``."""

    shards: Shards
    order: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        order: int = 2,
        discount: float = 0.75,
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> NgramModel:
        """Count the n-grams in all rows, including duplicate rows, and save the model.

        ``folder`` must not already contain a model. If it is omitted, the model is kept for the
        lifetime of the application. A model trained on no documents gives every token probability 1.
        """
        if order < 1 or not 0 < discount < 1:
            raise ValueError(
                "the order must be at least 1, and the discount between 0 and 1"
            )
        spark = docs.sparkSession
        target = _resolve_model_folder(docs.sparkSession, folder)
        with _tokenized_corpus(
            docs.select(F.lit(0), text_column), block_bytes
        ) as corpus:
            n_docs, n_tokens = (
                corpus.blocks.groupBy().sum("n_docs", "n_tokens").fillna(0).first()
            )
            n_shards = min(
                max(get_shuffle_partitions(spark), n_tokens // SHARD_TOKENS + 1),
                MAX_SHARDS,
            )
            shards = Shards(target.uri(), n_shards, n_tokens, discount)
            stats_df = _build_vocabulary(corpus, shards)
            model = cls(
                shards, order, int(_sum_stats_by_context(stats_df, "size")[1].sum())
            )
            corpus = _with_vocabulary(corpus, shards) if order > 1 else corpus
            for ngram_order in range(2, order + 1):
                frequent_hashes, counts = _sum_stats_by_context(stats_df, "frequent")
                start_context_hash = hash_rows([np.array([END])] * (ngram_order - 1))
                skewed_contexts = np.append(
                    frequent_hashes, start_context_hash
                ), np.append(counts, n_docs)
                SkewedContexts.write(
                    shards.file(ngram_order, "counts"), *skewed_contexts
                )
                stats_df = _build_ngrams(corpus, shards, ngram_order)
                shards.write_split_backoffs(
                    ngram_order, *_sum_stats_by_context(stats_df, "followers")
                )
        (target / "model.json").publish_text(model._describe())
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model that :meth:`fit` saved in ``folder``."""
        source = Location(spark, folder)
        metadata = json.loads((source / "model.json").read_text())
        shards = Shards(
            source.uri(),
            metadata["shards"],
            metadata["train_tokens"],
            metadata["discount"],
        )
        return cls(shards, metadata["order"], metadata["distinct_tokens"])

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` and two log10 probabilities.

        ``n_known`` counts the tokens seen in training. ``score`` comes from the n-gram model.
        ``base_score`` comes from a unigram baseline with add-0.1 smoothing, so the difference shows
        the gain from context. A null or empty text consists of just the end token. Rows with null
        or duplicate ids are scored like any other.
        """
        input_df = docs.select(id_column, text_column)
        schema = (
            f"id {input_df.schema[0].dataType.simpleString()},"
            " n_tokens bigint, n_known bigint, base_score double, score double"
        )
        with _tokenized_corpus(input_df, block_bytes) as corpus:
            corpus = _with_vocabulary(corpus, self.shards)
            responses_df = reduce(
                DataFrame.union,
                (
                    _look_up_ngrams(corpus, self.shards, n)
                    for n in range(2, self.order + 1)
                ),
                parcels.create_empty_messages(corpus.blocks.select("block"), 2),
            )
            scores_df = parcels.deliver_messages(
                responses_df, partial(self._score_block, corpus.uri), schema
            )
            return materialize(scores_df).withColumnRenamed("id", id_column)

    def _score_block(
        self, uri: str, block_id: int, messages: Iterator[Mail]
    ) -> Batches:
        """Score a block's documents, interpolating from the uniform distribution up each order."""
        block, shards = Block(uri, block_id), self.shards
        tokens = block.load("text", "tokens")
        lengths = block.load("text", "lengths")
        sum_per_doc = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
        counts = block.load("vocabulary", "counts")
        n_outcomes = self.distinct_tokens + 1
        baseline = (counts + BASE_PSEUDO_COUNT) / (
            shards.train_tokens + BASE_PSEUDO_COUNT * n_outcomes
        )

        is_trained = shards.train_tokens > 0
        unigram_backoff = (
            shards.discount * self.distinct_tokens / shards.train_tokens
            if is_trained
            else 1
        )
        probabilities = (
            PROBABILITY_BY_CODE[block.load("vocabulary", "shares")]
            + unigram_backoff / n_outcomes
        )[tokens]
        (prob_codes, backoff_codes), offset = parcels.concat_messages(messages), 0
        for order in range(2, self.order + 1):
            shard_ids, _, ngram_indices = block.ngrams(order, shards)
            probabilities *= PROBABILITY_BY_CODE[backoff_codes[offset:][ngram_indices]]
            probabilities += PROBABILITY_BY_CODE[prob_codes[offset:][ngram_indices]]
            offset += len(shard_ids)
        yield pa.record_batch(
            {
                "id": block.doc_ids(),
                "n_tokens": lengths,
                "n_known": sum_per_doc((counts > 0)[tokens], dtype=np.int64),
                "base_score": sum_per_doc(np.log10(baseline)[tokens]),
                "score": sum_per_doc(np.log10(np.minimum(probabilities, 1))),
            }
        )

    def _describe(self) -> str:
        return json.dumps(
            {
                "order": self.order,
                "discount": self.shards.discount,
                "shards": self.shards.count,
                "train_tokens": self.shards.train_tokens,
                "distinct_tokens": self.distinct_tokens,
            }
        )


def _resolve_model_folder(spark: SparkSession, folder: str | None) -> Location:
    if folder is None:
        return app_scoped_folder(spark, "ngrams")
    target = Location(spark, folder)
    if (target / "model.json").exists():
        raise FileExistsError(f"{folder} already holds a model")
    target.make_folder()
    return target


@contextmanager
def _tokenized_corpus(docs: DataFrame, block_bytes: int) -> Iterator[_Corpus]:
    """Tokenize (id, text) rows into temporary block files, which are deleted on exit."""
    sanitized_df = docs.toDF("id", "text").withColumn("text", sanitize_text("text"))
    folder = scratch_folder(docs.sparkSession, "blocks")
    folder.make_folder()
    write = partial(write_blocks, folder.uri(), block_bytes=block_bytes)
    try:
        yield _Corpus(
            folder.uri(), materialize(map_batches(sanitized_df, write, BLOCK_SCHEMA))
        )
    finally:
        folder.remove()


def _emit_messages(
    corpus: _Corpus, build_messages: _MessageBuilder, n_columns: int
) -> DataFrame:
    """Apply ``build_messages`` to each block and return the resulting messages."""
    uri, blocks_df = corpus
    return map_batches(
        blocks_df.repartition(get_shuffle_partitions(blocks_df.sparkSession), "block"),
        lambda batches: map(build_messages, iter_blocks(uri, batches)),
        parcels.schema(n_columns),
    )


def _build_shards(
    corpus: _Corpus,
    shards: Shards,
    order: int,
    counted_in: _MessageBuilder,
    write_shard: _ShardWriter,
) -> DataFrame:
    """Aggregate the per-block counts from ``counted_in``, write every shard and return the stats."""

    def merge_counts(shard: int, messages: Iterator[Mail]) -> Batches:
        *keys, counts = parcels.concat_messages(messages)
        distinct_keys, inverse = distinct_rows(keys)
        yield from write_shard(
            shard, distinct_keys, np.bincount(inverse, counts).astype(np.int64)
        )

    all_shards_df = corpus.blocks.sparkSession.range(shards.count, numPartitions=1)
    messages_df = _emit_messages(corpus, counted_in, order + 1).union(
        parcels.create_empty_messages(all_shards_df, order + 1)
    )
    return materialize(
        parcels.deliver_messages(messages_df, merge_counts, _STATS_SCHEMA)
    )


def _build_vocabulary(corpus: _Corpus, shards: Shards) -> DataFrame:
    def count_words(block: Block) -> pa.RecordBatch:
        hashes = block.word_hashes()
        counts = np.bincount(block.load("text", "tokens"))
        return parcels.pack_messages(
            shards.of_words(hashes), block.number, [hashes, counts]
        )

    def write_shard(shard: int, words: Columns, counts: np.ndarray) -> Batches:
        ids = shards.write_words(shard, words[0], counts)
        yield _make_stats_batch("size", np.array([0]), np.array([len(ids)]))
        yield _find_frequent_contexts([ids], counts, shards)

    return _build_shards(corpus, shards, 1, count_words, write_shard)


def _build_ngrams(corpus: _Corpus, shards: Shards, order: int) -> DataFrame:
    def count_ngrams(block: Block) -> pa.RecordBatch:
        shard_ids, ngrams, ngram_indices = block.ngrams(order, shards)
        return parcels.pack_messages(
            shard_ids, block.number, [*ngrams, np.bincount(ngram_indices)]
        )

    def write_shard(shard: int, ngrams: Columns, counts: np.ndarray) -> Batches:
        yield _make_stats_batch(
            "followers", *shards.write_ngrams(shard, ngrams, counts)
        )
        yield _find_frequent_contexts(ngrams, counts, shards)

    return _build_shards(corpus, shards, order, count_ngrams, write_shard)


def _with_vocabulary(corpus: _Corpus, shards: Shards) -> _Corpus:
    """Look up each word's id, count and discounted probability, and save them with its block."""
    uri = corpus.uri

    def build_requests(block: Block) -> pa.RecordBatch:
        hashes = block.word_hashes()
        return parcels.pack_messages(shards.of_words(hashes), block.number, [hashes])

    def handle_requests(shard: int, messages: Iterator[Mail]) -> Batches:
        look_up = shards.word_reader(shard)
        return (
            parcels.pack_messages(block_ids, shard, look_up(words))
            for block_ids, words in messages
        )

    def save_vocabulary(block_id: int, messages: Iterator[Mail]) -> Batches:
        ids, counts, prob_codes = parcels.concat_messages(messages)
        Block(uri, block_id).save(
            "vocabulary", ids=ids, counts=counts, shares=prob_codes
        )
        yield pa.record_batch({"block": [block_id]})

    responses_df = parcels.deliver_messages(
        _emit_messages(corpus, build_requests, 1), handle_requests, parcels.schema(3)
    )
    return _Corpus(
        uri,
        materialize(
            parcels.deliver_messages(responses_df, save_vocabulary, "block bigint")
        ),
    )


def _look_up_ngrams(corpus: _Corpus, shards: Shards, order: int) -> DataFrame:
    """Return messages of probability and backoff codes, which reach each block in request order."""

    def build_requests(block: Block) -> pa.RecordBatch:
        shard_ids, ngrams, _ = block.ngrams(order, shards)
        return parcels.pack_messages(shard_ids, block.number, ngrams)

    def handle_requests(shard: int, messages: Iterator[Mail]) -> Batches:
        sender = order * shards.count + shard
        look_up = shards.ngram_reader(shard, order)
        return (
            parcels.pack_messages(block_ids, sender, look_up(ngrams))
            for block_ids, ngrams in messages
        )

    return parcels.deliver_messages(
        _emit_messages(corpus, build_requests, order),
        handle_requests,
        parcels.schema(2),
    )


def _find_frequent_contexts(
    ngrams: Columns, counts: np.ndarray, shards: Shards
) -> pa.RecordBatch:
    """Find the n-grams that become skewed contexts at the next order.

    An n-gram's count is also its count as a context, unless it ends a text.
    """
    is_frequent = (counts >= shards.piece_tokens) & (ngrams[-1] != END)
    return _make_stats_batch(
        "frequent",
        hash_rows([column[is_frequent] for column in ngrams]),
        counts[is_frequent],
    )


def _make_stats_batch(
    kind: str, contexts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    kinds = pa.repeat(kind, len(contexts))
    return pa.record_batch({"kind": kinds, "context": contexts, "n": counts})


def _sum_stats_by_context(stats_df: DataFrame, kind: str) -> list[np.ndarray]:
    """Collect the contexts (at most a few per shard) and their totals for one kind of statistic."""
    totals_df = (
        stats_df.filter(F.col("kind") == kind).groupBy("context").agg(F.sum("n"))
    )
    return [column.to_numpy() for column in totals_df.toArrow().columns]
