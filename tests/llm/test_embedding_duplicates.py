"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimloom.llm.embedding_cells import CellIndex
from claimloom.llm.embedding_duplicates import EmbeddingDedup
from claimloom.llm.spherical_kmeans import (
    fit_centroids,
    find_nearest_centroids,
    normalize_rows,
)
from tests.llm.corpora import components, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_centroids_converge_to_cluster_directions():
    rng = np.random.default_rng(1)
    labels = np.arange(300) % 3
    points = normalize_rows(np.eye(8)[labels] + rng.normal(0, 0.1, (300, 8)))
    centroids = fit_centroids(points, 3, 0.9)
    assert np.all(centroids.diagonal() > 0.99)
    assert (
        find_nearest_centroids(points, centroids, 1, 0.9)[:, 0].tolist()
        == labels.tolist()
    )


def test_blockwise_comparison_finds_all_pairs_in_dense_cell(spark, no_broadcast):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + rng.normal(0, 0.05, (200, 32))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [cluster, [cluster[0]] * 30, chain, 3 * chain[:1], rng.normal(size=(400, 32))]
    )
    vectors = rng.permutation(vectors)
    adjacency = brute_force_adjacency_matrix(vectors)
    ids = range(len(vectors))
    groups = components(ids, zip(*np.nonzero(adjacency)))

    result_df = EmbeddingDedup(block_rows=50).groups(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors))
    )
    assert_same_rows(
        result_df,
        [(n, adjacency[n].sum(), min(groups[n]), min(groups[n]) == n) for n in ids],
    )


def test_large_near_duplicate_cluster_preserves_all_edges(spark):
    vectors = np.random.default_rng(4).normal(size=(9000, 64))
    vectors[:3000] = vectors[0] + 0.03 * vectors[:3000]
    result_df = EmbeddingDedup().groups(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors))
    )
    counts_df = result_df.groupBy("n_links", "kept").count()
    assert collect_sorted_rows(counts_df) == [
        (0, True, 6000),
        (2999, False, 2999),
        (2999, True, 1),
    ]


@pytest.mark.parametrize("crowd_rows", [20, 1024])
def test_dense_core_and_neighbours_match_brute_force(spark, crowd_rows):
    rng = np.random.default_rng(5)
    noise_scale = np.linspace(0.01, 0.45, 600)[:, None]
    cluster = rng.normal(size=32) + noise_scale * rng.normal(size=(600, 32))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[::20], rng.normal(size=(300, 32))])
    )
    adjacency = brute_force_adjacency_matrix(vectors)
    ids = range(len(vectors))
    groups = components(ids, zip(*np.nonzero(adjacency)))

    dedup = EmbeddingDedup(
        index=CellIndex(probes=64, crowd_rows=crowd_rows), block_rows=100
    )
    result_df = dedup.groups(create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors)))
    assert_same_rows(
        result_df,
        [(n, adjacency[n].sum(), min(groups[n]), min(groups[n]) == n) for n in ids],
    )


def test_dense_cluster_does_not_prevent_cell_split(spark):
    vectors = np.random.default_rng(6).normal(size=(9000, 64))
    vectors[:3000] = vectors[0] + 0.03 * vectors[:3000]
    df = create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors))
    index = CellIndex(2, 400, cell_rows=100)
    members_df = index.members(df.toDF("node", "vector"), 0.9).filter("node < 3000")
    assert collect_sorted_rows(
        members_df.selectExpr("count(DISTINCT core)", "count_if(core IS NULL)")
    ) == [(1, 0)]
    assert members_df.filter("in_crowd").selectExpr("max(size)").first()[0] <= 100

    counts_df = (
        EmbeddingDedup(index=index).groups(df).groupBy("n_links", "kept").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, True, 6000),
        (2999, False, 2999),
        (2999, True, 1),
    ]


@pytest.mark.parametrize("probes", [2, 3])
def test_cell_split_preserves_edges_between_dense_cluster_and_neighbours(spark, probes):
    rng = np.random.default_rng(7)
    cluster = np.eye(64)[0] + rng.normal(0, 0.005, (500, 64))
    # Add a few neighbours just outside the dense core, plus enough distant vectors to force a split.
    cosine = np.r_[np.linspace(0.895, 0.92, 8), np.full(700, 0.6)][:, None]
    orthogonal = np.sqrt(1 - cosine**2) * normalize_rows(rng.normal(size=(708, 63)))
    vectors = np.vstack(
        [cluster, np.hstack([cosine, orthogonal]), rng.normal(size=(5000, 64))]
    )
    adjacency = brute_force_adjacency_matrix(vectors)
    ids = range(len(vectors))
    groups = components(ids, zip(*np.nonzero(adjacency)))

    index = CellIndex(probes, sample_rows=1000, cell_rows=400, crowd_rows=100)
    dedup = EmbeddingDedup(index=index, block_rows=128)
    result_df = dedup.groups(create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors)))
    assert_same_rows(
        result_df,
        [(n, adjacency[n].sum(), min(groups[n]), min(groups[n]) == n) for n in ids],
    )


@pytest.mark.parametrize("cell_rows", [8192, 210])
def test_high_recall_and_no_false_positives_near_threshold(spark, cell_rows):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(4000, 64))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosine = np.where(np.arange(4000) % 2, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])

    dedup = EmbeddingDedup(index=CellIndex(sample_rows=3000, cell_rows=cell_rows))
    matched_rows = (
        dedup.groups(create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors)))
        .filter("n_links > 0")
        .collect()
    )
    assert all(row.vec_id % 2 == row.n_links == 1 for row in matched_rows)
    assert len(matched_rows) >= 0.97 * 4000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (None, [1.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0, 0.0, 0.1]),
        (24, [1.0]),
        (25, [-1.0, 0.0]),
        (25, [-1.0, 0.0]),
        (25, [0.0, 1.0]),
    ]
    assert_same_rows(
        EmbeddingDedup().groups(
            with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, rows))
        ),
        [
            *((n, 0, n, True) for n in range(len(invalid_vectors))),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (22, 1, 22, True),
            (23, 1, 22, False),
            (24, 0, 24, True),
            (25, 1, 25, True),
            (25, 1, 25, True),
            (25, 0, 25, True),
        ],
    )


def test_handles_input_without_valid_vectors(spark):
    assert (
        EmbeddingDedup().groups(create_df(spark, EMBEDDING_SCHEMA, [])).collect() == []
    )
    assert_same_rows(
        EmbeddingDedup().groups(create_df(spark, EMBEDDING_SCHEMA, [(1, None)])),
        [(1, 0, 1, True)],
    )
