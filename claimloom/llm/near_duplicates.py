"""Cluster near-duplicate documents using SimHash and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.hashing import row_hash
from claimloom.llm.columns import nest_row, unnest_row
from claimloom.llm.components import EDGE_SCHEMA, build_spanning_forest, with_component
from claimloom.llm.hamming import BUCKET_SIZE, HammingTables
from claimloom.llm.simhash import simhash
from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize


@dataclass(frozen=True)
class CoveringMasks:
    """A covering family of ``2 ** (radius + 1) - 1`` masks, each keeping about half of the bits.

    Every bit position gets a non-zero code of ``radius + 1`` bits, and every such code defines a
    mask of the positions whose codes are not orthogonal to it over GF(2). The codes of ``radius``
    positions cannot span that space, so some code is orthogonal to all and its mask excludes them.
    """

    radius: int

    def masks(self, positions: Sequence[int]) -> list[int]:
        # Put the unit vectors first so that no mask is empty given at least radius + 1 positions.
        codes = sorted(range(1, 2 ** (self.radius + 1)), key=int.bit_count)
        position_codes = list(zip(positions, cycle(codes)))
        return [
            sum(
                1 << position
                for position, code in position_codes
                if (code & selector).bit_count() % 2
            )
            for selector in codes
        ]


@dataclass(frozen=True)
class SimHashDedup:
    """Matches documents by fingerprint within Hamming distance ``radius``, with no false negatives.

    Shingles of ``shingle_words`` words are weighted by frequency. Null and blank texts have
    fingerprint 0 and are matched like any other. Each row is a separate document, even if its id is
    null or duplicated. Fingerprints are deduplicated first, so exact copies add no search cost.
    """

    shingle_words: int = 3
    radius: int = 3
    bucket_size: int = BUCKET_SIZE
    id_column: str = "doc_id"
    text_column: str = "text"

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, bigint ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component, including its own. It
        is null only if every id in the component is null.
        """
        keyed_df, fingerprints_df = self._linked(docs)
        components_df = fingerprints_df.groupBy("component").agg(
            F.min("key.id").alias("component_id")
        )
        labels_df = lookup(fingerprints_df.drop("key"), components_df, ["component"])
        return lookup(keyed_df, labels_df, ["fingerprint"]).select(
            F.col("key.id").alias(self.id_column), "fingerprint", "component_id"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep only the row with the smallest id in each component, with all its columns.

        Null ids sort last, ties are broken by row hash, and identical rows are kept once.
        """
        _, fingerprints_df = self._linked(docs)
        canonical_keys_df = fingerprints_df.groupBy("component").agg(
            F.min("key").alias("key")
        )
        # Cast to the stored key's exact type so the join reuses the shuffle from dropDuplicates.
        key = self._key(docs).cast(canonical_keys_df.schema["key"].dataType)
        distinct_df = nest_row(docs, key=key).dropDuplicates(["key"])
        return unnest_row(distinct_df.join(canonical_keys_df, "key", "left_semi"))

    def _key(self, docs: DataFrame) -> Column:
        """Build a key that identifies a row and sorts the row to keep first."""
        doc_id = F.col(self.id_column)
        return F.struct(
            doc_id.isNull().alias("nameless"),
            doc_id.alias("id"),
            row_hash(docs).alias("content"),
        )

    def _linked(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's key and fingerprint, and each fingerprint's minimum key and component."""
        tables = HammingTables(CoveringMasks(self.radius), self.bucket_size)
        fingerprint = simhash(self.text_column, self.shingle_words, _uniform_weights)
        keyed_df = materialize(
            docs.select(self._key(docs), fingerprint).toDF("key", "fingerprint")
        )
        distinct_df = materialize(
            keyed_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        edges_df = tables.search(
            distinct_df.select("fingerprint"), _build_edges, EDGE_SCHEMA
        )
        return keyed_df, with_component(distinct_df, "fingerprint", edges_df)


def _uniform_weights(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes, np.ones(len(hashes), np.int64)


def _build_edges(
    buckets: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    fingerprints = buckets["fingerprint"].to_numpy()
    return build_spanning_forest(fingerprints[left], fingerprints[right])
