"""Group near-duplicate embeddings by comparing them within spherical k-means cells.

Implements Abbas et al., "SemDeDup" (2023), with overlapping cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.components import find_component_roots, with_component
from claimloom.llm.embedding_cells import CellIndex
from claimloom.llm.spherical_kmeans import to_scaled_matrix
from claimloom.llm.tasks import Batches, map_batches, slice_by_keys, rebatch_by_group
from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize

_TILE_KEYS = ("cell", "first_block", "second_block")


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors in the same cell whose float64 cosine similarity is at least ``threshold``.

    Each cell of the ``index`` is split into blocks of about ``block_rows`` rows, and each pair of
    blocks (a tile) is one matrix product. Cells of any size are therefore compared exhaustively
    across many tasks, which emit only link counts and spanning edges. Identical vectors are
    deduplicated first. Vectors in the same core are guaranteed to link, so they are counted without
    comparison and a dense cluster of near-duplicates takes linear time.
    """

    threshold: float = 0.9
    index: CellIndex = CellIndex()
    block_rows: int = 1024
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` counts the other rows it links to, ``component_id`` is the smallest id in its
        connected component, and ``kept`` is true if that id is its own. Vectors of different
        dimensions never link, nor do vectors that are null, empty, all zero, or contain a null or
        non-finite element. Rows with null or duplicate ids are still treated as separate vectors.
        """
        vector = F.col(self.vector_column)
        digest = F.struct(
            F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
        )
        hashed = embeddings.select(
            F.col(self.id_column).alias("id"),
            vector.alias("vector"),
            F.when(_is_finite_nonzero(vector), digest).alias("digest"),
        )
        # Materialize so that node ids stay stable across task retries.
        nodes = materialize(
            hashed.dropna(subset="digest")
            .groupBy("vector", "digest")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = self.index.members(
            nodes.select("node", "copies", "vector"), self.threshold
        )
        matches = materialize(
            self._compare(members).unionByName(_links_within_cores(members))
        )
        labels = _label_components(nodes.drop("vector"), matches)
        component = F.coalesce("component_id", "id")
        return lookup(hashed.drop("vector"), labels, ["digest"], "left").select(
            F.col("id").alias(self.id_column),
            F.zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Return the ``links`` count and component ``root`` of each linked ``node``, per tile."""
        # Dense-cluster blocks are numbered after the regular blocks and paired only with those.
        blocks, dense_blocks = (
            F.ceil(F.col(n) / self.block_rows) for n in ("size", "crowd_size")
        )
        is_dense = F.col("in_crowd")
        node_hash = F.xxhash64("node")
        dense_block = blocks + F.pmod(node_hash, dense_blocks)
        pair_stop = F.when(is_dense, blocks).otherwise(blocks + dense_blocks)
        # In a split cell, pairs of regular members are compared in descendant cells instead.
        pair_start = F.when(_is_pass_through(), blocks).otherwise(0)
        tiles = (
            members.filter(blocks > 0)
            .withColumn(
                "block",
                F.when(is_dense, dense_block).otherwise(F.pmod(node_hash, blocks)),
            )
            .withColumn("partner", F.explode(F.sequence(pair_start, pair_stop - 1)))
            .withColumn("first_block", F.least("block", "partner"))
            .withColumn("second_block", F.greatest("block", "partner"))
            .drop("size", "crowd_size", "in_crowd", "was_split", "partner")
        )
        sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "block", "node"
        )
        compare = partial(_compare_tiles, threshold=self.threshold)
        return map_batches(
            sorted_tiles, compare, "node bigint, root bigint, links bigint"
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity. A null element makes the result null.
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _is_pass_through() -> Column:
    return F.col("was_split") & ~F.col("in_crowd")


def _links_within_cores(members: DataFrame) -> DataFrame:
    """Return the core's ``root`` and the intra-core ``links`` count for each ``node`` in a core."""
    # Select each node exactly once, from the final cell that has no earlier cells.
    first_cells = members.filter((F.size("earlier") == 0) & ~_is_pass_through())
    core_nodes = first_cells.select("node", "copies", "core").dropna()
    cores = materialize(
        core_nodes.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    links = (F.col("total") - F.col("copies")).alias("links")
    return (
        lookup(core_nodes, cores, ["core"])
        .select("node", "root", links)
        .filter("links > 0")
    )


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        for rows in slice_by_keys(*(batch[key].to_numpy() for key in _TILE_KEYS)):
            yield _compare_tile(batch[rows], threshold)


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    _, first_block, second_block = (tile[key][0].as_py() for key in _TILE_KEYS)
    block = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    first_idx = np.flatnonzero(block == first_block)
    second_idx = np.flatnonzero(block == second_block)
    vectors = to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[first_idx] @ vectors[second_idx].T
    cosines /= np.outer(norms[first_idx], norms[second_idx])
    left, right = np.nonzero(cosines >= threshold)
    left, right = first_idx[left], second_idx[right]

    # Count each pair once: in its shared core if it has one, otherwise in its first shared cell.
    core = pc.coalesce(tile["core"], tile["node"]).to_numpy()
    keep = (
        (left < right)
        & (core[left] != core[right])
        & ~_lists_overlap(tile["earlier"], left, right)
    )
    left, right = left[keep], right[keep]

    links = np.zeros(len(tile), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    roots = tile["node"].take(find_component_roots(len(tile), left, right))
    return pa.record_batch(
        {"node": tile["node"], "root": roots, "links": links}
    ).filter(links > 0)


def _lists_overlap(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs whose lists share at least one value."""
    sizes = pc.list_value_length(lists).to_numpy()
    # Pad each row with its own index so that padding never matches across rows.
    padded = np.repeat(np.arange(len(lists))[:, None], sizes.max(), axis=1)
    padded[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    overlaps = np.zeros(len(left), bool)
    for left_values, right_values in product(padded.T, repeat=2):
        overlaps |= left_values[left] == right_values[right]
    return overlaps


def _label_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``digest``."""
    edges = matches.select(F.col("node").alias("high"), F.col("root").alias("low"))
    counts = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    members = with_component(counts, "node", edges)
    components = members.groupBy("component").agg(F.min("id").alias("component_id"))
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return lookup(members, components, ["component"]).select(
        "digest", n_links.alias("n_links"), "component_id"
    )
