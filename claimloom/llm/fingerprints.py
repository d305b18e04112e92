"""Weighted SimHash document fingerprints, and near-duplicate search using permuted block tables.

The tables follow Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"
(2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.columns import nest_row, unnest_row
from claimloom.llm.hamming import BUCKET_SIZE, HammingTables
from claimloom.llm.simhash import BITS, simhash
from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize

DEFAULT_RADIUS = 3


@dataclass(frozen=True)
class PermutedBlocks:
    """Mask family that splits the bits into ``radius + leading`` blocks.

    Any pair within ``radius`` matches on at least ``leading`` blocks, and there is one table per
    combination of leading blocks. Spark groups by their bits directly, which is equivalent to
    permuting them to the front and sorting.
    """

    radius: int
    leading: int = 2

    def masks(self, positions: Sequence[int]) -> list[int]:
        parts = np.array_split(positions, self.radius + self.leading)
        blocks = [sum(1 << position for position in part.tolist()) for part in parts]
        return [sum(combination) for combination in combinations(blocks, self.leading)]


def fingerprint(text: Column | str, term_words: int = 2) -> Column:
    """Compute the weighted SimHash of the full text as a bigint, or 0 for null or blank text.

    A term's weight increases by one each time its frequency in the text doubles. Terms are word
    bigrams by default, because unigrams would make all texts in a language look alike. Fingerprints
    depend only on the text, so they are comparable across corpora.
    """
    return simhash(text, term_words, _log_count_weights)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_pairs(
    df: DataFrame,
    column: str = "fingerprint",
    radius: int = DEFAULT_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per pair of distinct fingerprints within Hamming distance ``radius``.

    The output columns are ``low``, ``high`` and ``distance``. Fingerprints are deduplicated first,
    so exact duplicates add no pairs. Nulls are ignored.
    """

    def build_pairs(
        buckets: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        low, high = np.sort(
            buckets["fingerprint"].to_numpy()[np.stack([left, right])], axis=0
        )
        return pa.record_batch({"low": low, "high": high})

    tables = HammingTables(PermutedBlocks(radius), bucket_size)
    pairs = tables.search(
        _count_fingerprints(df, column), build_pairs, "low bigint, high bigint"
    )
    return pairs.withColumn(
        "distance", F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    )


def with_neighbour_counts(
    df: DataFrame,
    column: str = "fingerprint",
    radius: int = DEFAULT_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a fingerprint within ``radius`` of this row's.

    Identical fingerprints and duplicate rows are included. A null fingerprint gets a null count.
    Pairs are aggregated within each task and never emitted as rows. ``df`` is read more than once,
    so materialize it first if its fingerprints have not been computed yet.
    """

    def count_neighbours(
        buckets: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        copies = buckets["copies"].to_numpy()
        counts = np.zeros(len(buckets), np.int64)
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        return pa.record_batch(
            {"fingerprint": buckets["fingerprint"], "n": counts}
        ).filter(counts > 0)

    fingerprint_counts = _count_fingerprints(df, column)
    tables = HammingTables(PermutedBlocks(radius), bucket_size)
    totals = (
        tables.search(
            fingerprint_counts, count_neighbours, "fingerprint bigint, n bigint"
        )
        .unionByName(
            fingerprint_counts.select("fingerprint", (F.col("copies") - 1).alias("n"))
        )
        .groupBy("fingerprint")
        .agg(F.sum("n").alias("n_near"))
    )
    keyed = nest_row(df, fingerprint=F.col(column))
    return unnest_row(lookup(keyed, totals, ["fingerprint"], "left"), "n_near")


def _count_fingerprints(df: DataFrame, column: str) -> DataFrame:
    non_null = df.select(F.col(column).alias("fingerprint")).dropna()
    return materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )


def _log_count_weights(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms, counts = np.unique(hashes, return_counts=True)
    return terms, np.frexp(counts)[1]
