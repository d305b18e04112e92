"""Test Elias-Fano structures and the sharded n-gram model against in-memory references."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from claimloom.llm import parcels
from claimloom.llm.elias_fano import NOT_FOUND, EliasFano, Trie
from claimloom.llm.language_model import NgramModel
from claimloom.llm.ngram_shards import distinct_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    configured,
    inject_task_failure,
    collect_sorted_rows,
)

END_TOKEN = b""


class ReferenceLanguageModel:
    """In-memory n-gram model with interpolated absolute discounting, quantized to match the trie."""

    def __init__(self, texts, order: int, discount: float = 0.75):
        self.order, self.discount = order, discount
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(order)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            [END_TOKEN] * (self.order - 1)
            + (text or "").encode().lower().split()
            + [END_TOKEN]
        )
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (self.followers[()] + 1)
        total = self.totals[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not total:
            return lower_order_prob
        backoff = self.discount * self.followers[ngram[:-1]] / total
        discounted_prob = (
            _quantize_probability((self.counts[ngram] - self.discount) / total)
            if self.counts[ngram]
            else 0
        )
        return (
            discounted_prob
            + (_quantize_probability(backoff) if ngram[:-1] else backoff)
            * lower_order_prob
        )

    def row(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        unigram_counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        total = self.totals[()] + 0.1 * (self.followers[()] + 1)
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in unigram_counts
        )
        score = math.fsum(
            math.log10(min(self.probability(ngram), 1)) for ngram in ngrams
        )
        return (
            len(ngrams),
            sum(count > 0 for count in unigram_counts),
            base_score,
            score,
        )


def _quantize_probability(probability: float) -> float:
    return 10 ** (round(math.log10(probability) * 64) / 64)


@pytest.mark.parametrize(
    ("size", "universe"), [(0, 9), (1, 1), (500, 40), (900, 10**5), (90, 2**63)]
)
def test_elias_fano_supports_random_access_and_successor_queries(size, universe):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, universe, size))
    values[: size // 2] //= 1000
    sequence = EliasFano(EliasFano.encode(values, "x"), "x")
    assert sequence.at(np.arange(size)).tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, rng.integers(0, universe, 300)])
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == values.searchsorted(targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_space_overhead_is_bounded():
    arrays = EliasFano.encode(np.arange(100_000) * 256, "x")
    assert sum(array.nbytes for array in arrays.values()) * 8 / 100_000 < 8 + 6


@pytest.mark.parametrize("size", [0, 1, 700])
def test_trie_matches_only_stored_ngrams_and_their_prefixes(size):
    rng = np.random.default_rng(size)
    stored, _ = distinct_rows(list(rng.integers(0, 12, (3, size)) ** 7))
    queries = rng.integers(0, 13, (3, 2000)) ** 7
    for depth, nodes in enumerate(
        Trie(Trie.encode(stored), 3).walk(list(queries)), start=1
    ):
        node_ids = {
            ngram: n for n, ngram in enumerate(sorted(set(zip(*stored[:depth]))))
        }
        assert nodes.tolist() == [
            node_ids.get(ngram, NOT_FOUND) for ngram in zip(*queries[:depth])
        ]


def test_varints_round_trip_at_every_bit_width():
    values = np.array(
        [2**bits + delta for bits in range(63) for delta in (-1, 0)] + [2**63 - 1]
    )
    encoded, offsets = parcels.encode_varints(values)
    assert parcels.decode_varints(encoded).tolist() == values.tolist()
    assert np.diff(offsets)[[0, 14, 15, -1]].tolist() == [1, 1, 2, 9]


@pytest.mark.parametrize(("order", "shards"), [(1, 2), (2, 1), (2, 9), (4, 5)])
def test_scores_match_reference_regardless_of_sharding(spark, order, shards):
    # One unigram and one bigram are frequent enough that their contexts are split across shards.
    skewed_rows = [
        (500 + n, " ".join(f"The hot w{n * k % 97}" for k in range(900)))
        for n in range(9)
    ]
    training_rows = [
        *((n, generate_text(n)) for n in range(40)),
        *skewed_rows,
        *EDGE_CASE_DOCUMENTS,
    ]
    scoring_rows = [
        *training_rows,
        (700, generate_text(700)),
        (701, "the hot never-seen hot the ka"),
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": str(shards)}):
        training_df = inject_task_failure(create_documents_df(spark, training_rows))
        model = NgramModel.fit(training_df, order=order, block_bytes=9000)
    scores_df = model.score(
        with_conflicting_columns(create_documents_df(spark, scoring_rows)),
        block_bytes=20_000,
    )
    reference = ReferenceLanguageModel([text for _, text in training_rows], order)
    assert_same_rows(
        scores_df, [(doc_id, *reference.row(text)) for doc_id, text in scoring_rows]
    )


def test_probabilities_sum_to_one_within_quantization_error():
    reference = ReferenceLanguageModel([generate_text(n) for n in range(20)], 2)
    unigrams = [ngram for ngram in reference.counts if len(ngram) == 1] + [
        (b"unknown",)
    ]
    for context in (b"ka", END_TOKEN, b"unknown"):
        total = sum(reference.probability((context, *unigram)) for unigram in unigrams)
        assert total == pytest.approx(1, abs=0.03)


def test_saved_model_scores_training_word_order_higher(spark, tmp_path):
    training_df = create_documents_df(
        spark, [(n, f"the cat sat on mat {n}") for n in range(20)]
    )
    model = NgramModel.fit(training_df, str(tmp_path))
    assert NgramModel.load(spark, str(tmp_path)) == model
    scores_df = model.score(
        create_documents_df(
            spark, [(1, "the cat sat on mat"), (2, "mat on sat cat the")]
        )
    )
    (_, base_score, score), (_, reversed_base_score, reversed_score) = (
        collect_sorted_rows(scores_df["doc_id", "base_score", "score"])
    )
    assert (
        score > base_score == pytest.approx(reversed_base_score)
        and base_score > reversed_score
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("claimloom-blocks-*")
    )
    with pytest.raises(FileExistsError):
        NgramModel.fit(training_df, str(tmp_path))


def test_fit_and_score_handle_empty_input(spark):
    model = NgramModel.fit(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
