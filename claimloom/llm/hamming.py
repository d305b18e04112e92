"""Exact search for pairs of fingerprints within a Hamming radius.

A mask family defines one hash table per mask, which buckets fingerprints by their masked bits. If
every set of ``radius`` bits is disjoint from at least one mask, every near pair shares a bucket.

Fingerprints in an oversized bucket can differ only in the unmasked bits, so the family is applied
recursively to those bits until every bucket is within the size limit. No pairs are lost, however
many near-duplicates a text has, and tables are added as a growing corpus fills the existing ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.simhash import BITS
from claimloom.llm.tasks import Batches, map_batches, mark_run_starts, rebatch_by_group
from claimloom.operators.joins import lookup
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize

BUCKET_SIZE = 1024

# Callback that reduces a batch and its near pairs (two arrays of row indices) to output rows.
Summary = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]

_BUCKET_KEYS = ("key", "table")


class MaskFamily(Protocol):
    """Generates a fixed number of masks; any ``radius`` bits are disjoint from at least one."""

    radius: int

    def masks(self, positions: Sequence[int]) -> list[int]:
        """Return masks over ``positions``. All must be non-zero if ``len(positions) > radius``."""


@dataclass(frozen=True)
class HammingTables:
    """Hash tables for a mask family. Buckets over ``bucket_size`` are split, never truncated.

    Tables use heap numbering: 0 is the root, whose mask is empty, and with ``n`` masks in the
    family, the children of table ``t`` start at ``t * n + 1``.
    """

    family: MaskFamily
    bucket_size: int = BUCKET_SIZE

    def __post_init__(self):
        if self.family.radius < 0 or self.bucket_size < 2**self.family.radius:
            raise ValueError(
                "the radius must not be negative, nor bucket_size below 2 ** radius"
            )

    def search(
        self, fingerprints: DataFrame, summary_fn: Summary, schema: str
    ) -> DataFrame:
        """Pass every near pair to ``summary_fn`` exactly once and return its output.

        ``fingerprints`` must be materialized and have one row per distinct ``fingerprint``.
        """

        def summarise(batches: Batches) -> Batches:
            for buckets in rebatch_by_group(batches, _BUCKET_KEYS):
                yield summary_fn(buckets, *self._near_pairs(buckets))

        entries = self._small_buckets(fingerprints)
        sorted_entries = entries.repartition(*_BUCKET_KEYS).sortWithinPartitions(
            *_BUCKET_KEYS
        )
        return map_batches(sorted_entries, summarise, schema)

    def _small_buckets(self, fingerprints: DataFrame) -> DataFrame:
        root = {
            "table": F.lit(0).cast("bigint"),
            "masks": F.lit(self._signed_masks_below(0)),
        }
        entries = self._one_level_down(fingerprints.withColumns(root))
        leaves = []
        while True:
            sizes = entries.groupBy(*_BUCKET_KEYS).count()
            oversized = materialize(
                sizes.filter(F.col("count") > self.bucket_size).drop("count")
            )
            if oversized.isEmpty():
                return reduce(DataFrame.unionByName, leaves, entries)
            leaves.append(lookup(entries, oversized, _BUCKET_KEYS, "left_anti"))
            to_split = materialize(
                lookup(entries, oversized, _BUCKET_KEYS, "left_semi")
            )
            # Every level consumes unmasked bits, so the mask family bounds the number of tables
            # collected, regardless of data size.
            tables = [
                row.table for row in oversized.select("table").distinct().collect()
            ]
            child_masks = create_literal_df(
                entries.sparkSession,
                "table bigint, masks array<bigint>",
                [(table, self._signed_masks_below(table)) for table in tables],
            )
            entries = self._one_level_down(
                to_split.join(F.broadcast(child_masks), "table")
            )

    def _one_level_down(self, df: DataFrame) -> DataFrame:
        """Explode each row into one child table entry per mask in ``masks``."""
        bucket_columns = {
            "table": F.col("table") * len(_get_child_masks(self.family, 0))
            + F.col("place")
            + 1,
            "key": F.col("fingerprint").bitwiseAND(F.col("mask")),
        }
        exploded = df.select("*", F.posexplode("masks").alias("place", "mask"))
        return exploded.withColumns(bucket_columns).drop("masks", "place", "mask")

    def _signed_masks_below(self, table: int) -> list[int]:
        return (
            np.array(_get_child_masks(self.family, table), np.uint64)
            .view(np.int64)
            .tolist()
        )

    def _near_pairs(self, buckets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Find near pairs by comparing rows at offsets 1, 2, 3, ... within each bucket."""
        bits = buckets["fingerprint"].to_numpy().view(np.uint64)
        tables = buckets["table"].to_numpy()
        bucket_ids = np.append(
            np.cumsum(mark_run_starts(buckets["key"].to_numpy(), tables)), 0
        )
        rows = np.arange(len(bits))
        offset = 0
        matches = []
        while len(rows):
            offset += 1
            rows = rows[bucket_ids[rows] == bucket_ids[rows + offset]]
            near = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= self.family.radius
            ]
            matches.append(np.stack([near, near + offset]))
        left, right = np.concatenate(matches, axis=1)

        # Deduplicate across tables: keep a pair only in the first table where it shares a bucket.
        diff_bits = bits[left] ^ bits[right]
        pair_tables = tables[left]
        keep = np.ones(len(left), bool)
        for table in np.unique(pair_tables).tolist():
            pairs = np.flatnonzero(pair_tables == table)
            for mask in _get_preceding_masks(self.family, table):
                keep[pairs] &= diff_bits[pairs] & np.uint64(mask) != 0
        return left[keep], right[keep]


def _get_parent_and_index(family: MaskFamily, table: int) -> tuple[int, int]:
    return divmod(table - 1, len(_get_child_masks(family, 0)))


@lru_cache(maxsize=4096)
def _get_child_masks(family: MaskFamily, table: int) -> list[int]:
    """Return the masks of the children of ``table``. Each includes the mask of ``table``."""
    base_mask = 0
    if table:
        parent, index = _get_parent_and_index(family, table)
        base_mask = _get_child_masks(family, parent)[index]
    unmasked = [position for position in range(BITS) if not base_mask >> position & 1]
    return [base_mask | mask for mask in family.masks(unmasked)]


def _get_preceding_masks(family: MaskFamily, table: int) -> list[int]:
    """Return the masks of the earlier siblings of ``table`` and of each of its ancestors."""
    masks = []
    while table:
        table, index = _get_parent_and_index(family, table)
        masks += _get_child_masks(family, table)[:index]
    return masks
