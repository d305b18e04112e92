"""Entity resolution for NPIs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize

_IDENTITY_COLUMNS = ("last_name", "first_name", "city", "state")


def resolve_identities(prescribers: DataFrame) -> DataFrame:
    """Return each NPI with the smallest NPI and the size of its connected component.

    Two NPIs are linked if they have records with the same full name, city and state. Each is
    linked only to the smallest matching NPI, which connects them without generating all pairs.
    """
    records = materialize(
        prescribers.withColumns(
            {name: F.upper(name) for name in ("last_name", "first_name")}
        )
    )
    identities = records.select("npi", *_IDENTITY_COLUMNS).dropna()
    min_npis = identities.groupBy(*_IDENTITY_COLUMNS).agg(F.min("npi").alias("low"))
    edges = lookup(identities, min_npis, _IDENTITY_COLUMNS).select(
        F.col("npi").alias("high"), "low"
    )

    child_nodes = connected_components(edges).select(
        F.col("high").alias("npi"), F.col("low").alias("group_npi")
    )
    group_sizes = child_nodes.groupBy("group_npi").agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_members = lookup(child_nodes, group_sizes, ["group_npi"]).unionByName(
        group_sizes.withColumn("npi", F.col("group_npi"))
    )
    return (
        records.select("npi")
        .distinct()
        .join(group_members, "npi", "left")
        .select(
            "npi",
            F.coalesce("group_npi", "npi").alias("group_npi"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high`` >= ``low``) until each node points to its component's minimum node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and each iteration halves a long chain.
    """
    edges = materialize(input_edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "left"
    ).select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    non_min_edges = lookup(edges, min_neighbours, ["high"]).filter(
        F.col("low") != F.col("lowest")
    )
    return (
        non_min_edges.select(F.col("low").alias("high"), "lowest")
        .unionByName(min_neighbours)
        .withColumnRenamed("lowest", "low")
        .distinct()
    )
