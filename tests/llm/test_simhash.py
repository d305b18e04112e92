"""Test SimHash fingerprints, block tables and deduplication against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from claimloom.llm import components as component_search
from claimloom.llm import fingerprints
from claimloom.llm.fingerprints import PermutedBlocks
from claimloom.llm.hamming import HammingTables
from claimloom.llm.near_duplicates import CoveringMasks, SimHashDedup
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    components,
    create_documents_df,
    generate_text,
    min_non_null,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(
    text: str | None, shingle_size: int, weight_fn=lambda count: count
) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    bit_sums = [0] * 64
    for shingle, count in Counter(
        " ".join(words[i : i + shingle_size]) for i in starts
    ).items():
        shingle_hash = xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for bit in range(64):
            bit_sums[bit] += (
                weight_fn(count) if shingle_hash >> bit & 1 else -weight_fn(count)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def generate_clustered_fingerprints(size: int) -> list[int]:
    """Generate `size` fingerprints within Hamming distance 4 of a centre, plus 20 random outliers."""
    rng = random.Random(size)
    centre = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(0, 4)) for _ in range(size)]
    cluster = [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    return [
        to_signed_int64(bits)
        for bits in (*cluster, *(rng.getrandbits(64) for _ in range(20)))
    ]


def generate_near_duplicates() -> list[tuple]:
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(30)]
    words = generate_text(3, 400).split()
    for doc_id in range(100, 160):
        words[doc_id] = "changed"
        rows.append((doc_id, " ".join(words)))
    return [
        *rows,
        *((doc_id, generate_text(7).upper()) for doc_id in range(200, 240)),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize("family", [CoveringMasks, PermutedBlocks])
@pytest.mark.parametrize(
    ("radius", "bits"), [(0, 64), (1, 64), (3, 64), (3, 4), (3, 9), (5, 14)]
)
def test_masks_guarantee_collision_within_radius(family, radius, bits):
    masks = family(radius).masks(range(bits))
    assert all(masks)
    for flipped in combinations([1 << bit for bit in range(bits)], radius):
        assert any(not mask & sum(flipped) for mask in masks)


def test_rejects_bucket_size_too_small_for_radius():
    with pytest.raises(ValueError, match="bucket_size"):
        HammingTables(CoveringMasks(3), bucket_size=7)


def test_fingerprint_weights_terms_by_log_frequency(spark):
    rows = [(1, "a b " * 9 + "c d e"), *EDGE_CASE_DOCUMENTS]
    result_df = create_documents_df(spark, rows).select(
        "doc_id", fingerprints.fingerprint("text")
    )
    assert_same_rows(
        result_df,
        [(doc_id, reference_simhash(text, 2, int.bit_length)) for doc_id, text in rows],
    )


def test_similarity_decreases_as_more_words_change(spark):
    words = generate_text(1, 600).split()
    replacements = generate_text(2, 600).split()
    rows = [(n, " ".join(replacements[:n] + words[n:])) for n in (0, 30, 250, 600)]
    original = fingerprints.fingerprint(F.lit(" ".join(words)))
    similarity = fingerprints.fingerprint_similarity(
        fingerprints.fingerprint("text"), original
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            create_documents_df(spark, rows).select("doc_id", similarity)
        )
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > 0.3


def test_invalid_utf8_bytes_hash_as_replacement_characters(spark):
    fingerprint_col = fingerprints.fingerprint(F.unhex(F.lit("61ff62")).cast("string"))
    assert collect_sorted_rows(spark.range(1).select(fingerprint_col)) == [
        (reference_simhash("a\ufffdb", 2),)
    ]


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 1024), (3, 8), (1, 4)])
def test_block_tables_find_every_near_pair_once(spark, radius, bucket_size):
    values = generate_clustered_fingerprints(300)
    df = create_df(spark, "bits bigint", [(None,), *zip(values)])
    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
    ]
    with configured(spark, SMALL_BATCH_CONF):
        result_df = fingerprints.find_near_pairs(df, "bits", radius, bucket_size)
        assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= radius])


def test_neighbour_counts_include_exact_duplicates(spark, no_broadcast):
    values = generate_clustered_fingerprints(150) + [0] * 90
    df = with_conflicting_columns(
        create_df(spark, "bits bigint", [(None,), *zip(values)])
    )
    result_df = fingerprints.with_neighbour_counts(df, "bits", bucket_size=32)
    assert result_df.columns == [*df.columns, "n_near"]
    expected = [
        (value, sum(hamming_distance(value, other) <= 3 for other in values) - 1)
        for value in values
    ]
    assert_same_rows(result_df.select("bits", "n_near"), [(None, None), *expected])


@pytest.mark.parametrize("bucket_size", [1024, 8])
def test_connected_components_match_brute_force(spark, bucket_size):
    rows = generate_near_duplicates()
    hashes = [reference_simhash(text, 3) for _, text in rows]
    nodes = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    groups = components(nodes, edges)
    # The test data must include documents that are only connected transitively.
    assert any(
        hamming_distance(hashes[a], hashes[b]) > 3 for a in nodes for b in groups[a]
    )

    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        SimHashDedup(bucket_size=bucket_size).components(docs_df),
        [
            (rows[a][0], hashes[a], min_non_null(rows[b][0] for b in groups[a]))
            for a in nodes
        ],
    )


def test_drop_duplicates_keeps_one_row_per_group(spark, no_broadcast):
    duplicates = [
        (None, generate_text(1)),
        (5, generate_text(1)),
        (3, generate_text(1) + "\n"),
        (3, generate_text(1) + "\n"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*duplicates, *EDGE_CASE_DOCUMENTS])
    )
    deduped_df = SimHashDedup().drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    # Expect one shuffle for the document text and two for the keys of the retained rows.
    assert get_physical_plan(deduped_df).count("Exchange") == 3
    expected_ids = [None, -(2**62), 3, 9001, 9004, 9005, 9006, 9006]
    assert collect_sorted_rows(deduped_df.select("doc_id", "key")) == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_chain_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(component_search, "_LINKS_AT_ONCE", 10)
    edges_df = spark.range(1, 30).select(
        F.col("id").alias("high"), (F.col("id") - 1).alias("low")
    )
    result_df = component_search.with_component(spark.range(31), "id", edges_df)
    assert collect_sorted_rows(result_df) == [
        *((node, 0) for node in range(30)),
        (30, 30),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert SimHashDedup().components(docs_df).isEmpty()
    assert SimHashDedup().drop_duplicates(docs_df).isEmpty()
    assert fingerprints.find_near_pairs(docs_df, "doc_id").isEmpty()
    assert fingerprints.with_neighbour_counts(docs_df, "doc_id").isEmpty()
