"""Connected components over the edges found by near-duplicate detection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import Batches, map_batches
from claimloom.operators.identity import connected_components
from claimloom.sources.scratch import materialize

EDGE_SCHEMA = "high bigint, low bigint"

# Number of edges a task merges at a time, using about 100 MB of memory.
_LINKS_AT_ONCE = 1 << 20


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node from 0 to ``num_nodes - 1``, return the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, preserving the input's components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"high": nodes, "low": roots}).filter(nodes != roots)


def with_component(nodes_df: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Materialize ``nodes_df`` with ``component``, the smallest node reachable through ``links``.

    Edges are first merged within each partition, which saves most iterations of the distributed
    algorithm. They are partitioned by their higher endpoint because the lower one may be a hot key.
    """
    links = materialize(links)
    num_partitions = links.count() // _LINKS_AT_ONCE + 1
    components_df = connected_components(
        map_batches(links.repartition(num_partitions, "high"), _merge, EDGE_SCHEMA)
    )
    roots_df = components_df.withColumnsRenamed({"high": node, "low": "component"})
    labelled_df = nodes_df.join(roots_df, node, "left")
    return materialize(
        labelled_df.withColumn("component", F.coalesce("component", node))
    )


def _merge(batches: Batches) -> Batches:
    def merge_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_spanning_forest(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_AT_ONCE:
            yield merge_buffer(buffer)
            buffer = []
    if buffer:
        yield merge_buffer(buffer)
