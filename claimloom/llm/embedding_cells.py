"""Assign vectors to small, overlapping cells so that similar vectors share a cell."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.array_files import ArrayFile, write_arrays
from claimloom.llm.spherical_kmeans import (
    to_scaled_matrix,
    fit_centroids,
    find_nearest_centroids,
    normalize_rows,
)
from claimloom.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_by_keys,
    ship_package,
)
from claimloom.operators.joins import lookup
from claimloom.sources.scratch import app_scoped_folder, materialize

_MAX_CENTROIDS = 4096
_SAMPLE_ROWS_PER_CENTROID = 8

# Approximate cap on the total number of elements in a sample, regardless of vector dimension.
_SAMPLE_ELEMENTS = 1 << 23

# Minimum expected sample size, large enough that a sample is never empty in practice.
_MIN_SAMPLE_ROWS = 64

# Prevents rounding error from admitting a vector to a core or excluding a core's neighbour.
_CORE_MARGIN = 1e-9

# Cell statistics added to each member row.
_SIZE_COLUMNS = ("size", "crowd", "crowd_size", "in_crowd")


@dataclass(frozen=True)
class CellIndex:
    """Hierarchical spherical k-means that splits cells with more than ``cell_rows`` members.

    Each set of centroids is fitted in one task, on a sample of up to about ``sample_rows`` vectors.
    Every vector is then assigned to its ``probes`` nearest cells, to avoid missing pairs that
    straddle a cell boundary. With five probes, one level has at least 96% recall for pairs with a
    cosine similarity of exactly 0.9 among scattered vectors, and finds nearly all closer pairs.

    Two vectors are linked if their similarity is at least ``link_cosine``. A core is the set of
    vectors within half that angle of a top-level centroid, so it forms a clique. A cell's largest
    core is its dense cluster (``crowd``) if it has more than ``crowd_rows`` members in the cell.
    These need no pairwise comparison, so they are excluded from the cell size and centroid fitting.
    When a cell is split, its dense cluster stays in the parent cell and is compared with every
    member within 1.5 times the link angle of the core's centroid. By the triangle inequality, no
    other member can link to it.
    """

    probes: int = 5
    sample_rows: int = 50_000
    cell_rows: int = 8192
    crowd_rows: int = 1024

    def members(self, nodes: DataFrame, link_cosine: float) -> DataFrame:
        """Return one row per node and ``cell`` of its ``vector``, with a nullable ``core``.

        ``crowd_size`` counts the cell's rows flagged ``in_crowd``, and ``size`` counts the rest.
        ``earlier`` lists the row's cells that precede this cell or one of its ancestors, so two
        rows have disjoint ``earlier`` lists in at most one shared cell. A cell flagged
        ``was_split`` covers only pairs with one row in its dense cluster; other pairs are compared
        in its descendants.
        """
        ship_package(nodes.sparkSession)
        uri = app_scoped_folder(nodes.sparkSession, "centres").uri()
        # Vectors of the same dimension start in the same root cell.
        root_columns = {
            "cell": F.size("vector"),
            "earlier": F.array().cast("array<bigint>"),
            "above": F.lit(0),
            "core": F.lit(None).cast("bigint"),
        }
        to_split, _ = self._sized(nodes.withColumns(root_columns))
        leaves = []
        # A cell holding a large share of its parent is one tight cluster; splitting would not help.
        should_split = F.col("size").between(
            self.cell_rows + 1, F.col("above") / self.probes - 1
        )
        while True:
            members, sizes = self._sized(self._split(to_split, uri, link_cosine))
            leaves.append(
                members.filter(~should_split).withColumn("was_split", F.lit(False))
            )
            if sizes.filter(should_split).isEmpty():
                return reduce(DataFrame.unionByName, leaves).drop("above", "crowd")
            to_split = materialize(members.filter(should_split))
            if not sizes.filter(should_split & F.col("crowd").isNotNull()).isEmpty():
                dense_clusters = self._crowds_with_neighbours(
                    to_split, uri, link_cosine
                )
                leaves.append(dense_clusters.withColumn("was_split", F.lit(True)))
                to_split = to_split.filter(~F.col("in_crowd"))

    def _crowds_with_neighbours(
        self, members: DataFrame, uri: str, link_cosine: float
    ) -> DataFrame:
        """Keep only each cell's dense cluster, if any, and the members that could link to it."""
        dense_cells = members.filter(F.col("crowd").isNotNull()).sortWithinPartitions(
            "crowd"
        )
        filter_nearby = partial(
            _find_near_dense_cluster, uri=uri, link_cosine=link_cosine
        )
        candidates = map_batches(
            dense_cells, filter_nearby, dense_cells.schema.simpleString()
        )
        return self._sized(materialize(candidates.drop(*_SIZE_COLUMNS)))[0]

    def _sized(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members joined with their cell sizes, and the per-cell size table."""
        is_dense = F.col("core").isNotNull() & (F.col("count") > self.crowd_rows)
        dense_cluster = F.max(F.when(is_dense, F.struct("count", "core")))
        sizes = materialize(
            members.groupBy("cell", "above", "core")
            .count()
            .groupBy("cell", "above")
            .agg(
                F.sum("count").alias("total"),
                dense_cluster["core"].alias("crowd"),
                F.zeroifnull(dense_cluster["count"]).alias("crowd_size"),
            )
            .withColumn("size", F.col("total") - F.col("crowd_size"))
        )
        joined = lookup(
            members, sizes, ["cell", "above"], counted_in=sizes, weight="total"
        )
        in_dense_cluster = F.coalesce(F.col("core") == F.col("crowd"), F.lit(False))
        return joined.withColumn("in_crowd", in_dense_cluster).drop("total"), sizes

    def _split(self, members: DataFrame, uri: str, link_cosine: float) -> DataFrame:
        """Fit centroids for each cell and reassign its members to the nearest child cells."""
        sample_size = F.least(
            F.lit(self.sample_rows), _SAMPLE_ELEMENTS / F.size("vector")
        )
        sample = (
            members.filter(~F.col("in_crowd"))
            .withColumn("draw", F.xxhash64("cell", "vector") / 2.0**64 + 0.5)
            .filter(
                F.col("draw") * F.col("size")
                <= F.greatest(sample_size, F.lit(_MIN_SAMPLE_ROWS))
            )
        )

        def fit_cell(rows: pa.Table) -> pa.Table:
            vectors = _to_unit_vectors(
                rows.sort_by("draw")["vector"].combine_chunks()
            ).astype("f4")
            # This cell count balances assignment cost against pairwise comparison cost.
            n_cells = min(
                math.isqrt(rows["size"][0].as_py() * self.probes), _MAX_CENTROIDS
            )
            n_cells = min(n_cells, len(rows) // _SAMPLE_ROWS_PER_CENTROID + 1)
            centroids = fit_centroids(vectors, n_cells, link_cosine)
            write_arrays(
                f"{uri}/{rows['cell'][0]}.arrow", {"centres": centroids.reshape(-1)}
            )
            return rows.select(["cell"])[:1]

        by_cell = sample.select("cell", "size", "draw", "vector").groupBy("cell")
        fitted = by_cell.applyInArrow(fit_cell, members.select("cell").schema)
        fitted.write.format("noop").mode("append").save()
        assign = partial(self._assign, uri=uri, link_cosine=link_cosine)
        placeholder_columns = {"nearest": F.array(F.lit(0)), "central": F.lit(True)}
        schema = members.withColumns(placeholder_columns).schema.simpleString()
        assigned = materialize(
            map_batches(members.sortWithinPartitions("cell"), assign, schema)
        )

        children = F.transform(
            F.sort_array("nearest"), lambda idx: F.xxhash64("cell", idx)
        )
        # Assign cores only at the top level, where a vector has a single nearest centroid and
        # therefore the same core in all its cells.
        in_core = F.col("central") & (F.col("above") == 0)
        nearest = F.col("nearest")[0]
        # A core id encodes its centroid, and is negative to avoid collisions with node ids.
        core_id = F.when(
            in_core, -F.col("cell").cast("bigint") * _MAX_CENTROIDS - nearest
        )
        child_columns = {
            "core": F.coalesce("core", core_id),
            "cell": F.col("child"),
            "earlier": F.concat("earlier", F.slice("children", 1, F.col("place"))),
            "above": F.col("size"),
        }
        return (
            assigned.withColumn("children", children)
            .select("*", F.posexplode("children").alias("place", "child"))
            .withColumns(child_columns)
            .select(*members.drop(*_SIZE_COLUMNS).columns)
        )

    def _assign(self, batches: Batches, uri: str, link_cosine: float) -> Batches:
        load_centroids = lru_cache(1)(
            lambda cell: ArrayFile(f"{uri}/{cell}.arrow")["centres"]
        )
        for batch in batches:
            for rows in slice_by_keys(batch["cell"].to_numpy()):
                cell, vectors = batch["cell"][rows.start], _to_unit_vectors(
                    batch["vector"][rows]
                )
                centroids = load_centroids(cell.as_py()).reshape(-1, vectors.shape[1])
                nearest = find_nearest_centroids(
                    vectors.astype("f4"), centroids, self.probes, link_cosine
                )
                cosines = (
                    vectors * normalize_rows(centroids[nearest[:, 0]].astype("f8"))
                ).sum(axis=1)
                central = pa.array(
                    cosines >= math.cos(math.acos(link_cosine) / 2) + _CORE_MARGIN
                )
                nearest_lists = list_array(
                    nearest[nearest >= 0],
                    lengths_to_offsets((nearest >= 0).sum(axis=1)),
                )
                yield batch[rows].append_column("nearest", nearest_lists).append_column(
                    "central", central
                )


def _find_near_dense_cluster(batches: Batches, uri: str, link_cosine: float) -> Batches:
    min_cosine = math.cos(min(1.5 * math.acos(link_cosine), math.pi)) - _CORE_MARGIN
    load_centroids = lru_cache(1)(
        lambda cell: ArrayFile(f"{uri}/{cell}.arrow")["centres"]
    )
    for batch in batches:
        for rows in slice_by_keys(batch["crowd"].to_numpy()):
            root_cell, centroid_idx = divmod(
                -batch["crowd"][rows.start].as_py(), _MAX_CENTROIDS
            )
            vectors = _to_unit_vectors(batch["vector"][rows])
            centroids = load_centroids(root_cell).reshape(-1, vectors.shape[1])
            centroid = normalize_rows(centroids[[centroid_idx]].astype("f8"))[0]
            yield batch[rows].filter(vectors @ centroid >= min_cosine)


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return normalize_rows(to_scaled_matrix(vectors))
