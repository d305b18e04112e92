"""Tests for the provider dimension's SCD Type 2 rules, on data small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from claimloom.functions.dates import OPEN_END_DATE
from claimloom.operators import history, scd2
from claimloom.plans import providers
from claimloom.queries.release import ENGINEER
from claimloom.sources.extracts import CLAIM_HISTORY
from claimloom.tables import DIM_PROVIDER, DIM_PROVIDER_FLAT
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_extract,
)

SEEDED = date(2026, 1, 1)
MERGED = date(2026, 1, 2)
MERGED_AGAIN = date(2026, 1, 3)

TARGET_ROWS = [
    (1, "Unchanged", "Cardiology", "NY"),
    (2, "Retrained", "Cardiology", "NY"),
    (3, "Filled in", None, "NY"),
    (4, "Renamed", "Cardiology", "NY"),
    (5, "Two states", "Oncology", "CA"),
    (5, "Two states", "Oncology", "NV"),
    (7, "Departed", "Urology", None),
    (8, "Stored twice", "Urology", "TX"),
    (8, "Stored twice", "Urology", "TX"),
]

SOURCE_ROWS = [
    (1, "Unchanged", "Cardiology", "NY"),
    (2, "Retrained", "Neurology", "NY"),
    (3, "Filled in", "Dermatology", "NY"),
    (4, "New name", "Cardiology", "NY"),
    (5, "Two states", "Oncology", "CA"),
    (5, "Two states", "Oncology", "NV"),
    (6, "Newcomer", "Cardiology", "TX"),
    (8, "Stored twice", "Urology", "TX"),
]


@pytest.fixture
def source(spark):
    return create_df(spark, DIM_PROVIDER_FLAT.ddl, SOURCE_ROWS)


@pytest.fixture
def seeded(spark):
    rows = [
        (key, *row, SEEDED, OPEN_END_DATE, True)
        for key, row in enumerate(TARGET_ROWS, start=1)
    ]
    return create_df(spark, DIM_PROVIDER.ddl, rows)


@pytest.mark.parametrize(
    ("rules", "expired_keys"),
    [
        (scd2.STANDARD_RULES, [2, 5, 6]),
        (scd2.MergeRules(tracked=("provider_name",)), [4]),
        (scd2.MergeRules(null_safe=True), [2, 3, 5, 6]),
        (scd2.MergeRules(close_missing=True), [2, 5, 6, 7]),
        (scd2.MergeRules(one_current=True), [2, 5, 6, 8]),
    ],
)
def test_merge_rules_expire_expected_versions(seeded, source, rules, expired_keys):
    updated_df = scd2.expire_versions(seeded, source, MERGED, rules)
    assert collect_sorted_rows(
        updated_df.select("provider_key", "expiry_date", "is_current")
    ) == [
        (key, SEEDED, False) if key in expired_keys else (key, OPEN_END_DATE, True)
        for key in range(1, len(TARGET_ROWS) + 1)
    ]


def test_merge_preview_classifies_applied_and_ignored_changes(seeded, source):
    assert_same_rows(
        scd2.preview_merge(seeded, source).drop("source_rows", "current_rows"),
        [
            (1, "same", 0, 0),
            (2, "changed", 1, 1),
            (3, "null_change", 0, 0),
            (4, "renamed", 0, 0),
            (5, "changed", 2, 2),
            (6, "new", 0, 1),
            (7, "absent", 0, 0),
            (8, "same", 0, 0),
        ],
    )


def test_merge_adds_versions_without_rewriting_expired_ones(warehouse, seeded, source):
    def list_expired_version_files() -> set[str]:
        return {
            path
            for path in warehouse.read(DIM_PROVIDER).inputFiles()
            if "=false" in path
        }

    with warehouse.transaction() as tx:
        tx.replace(DIM_PROVIDER, seeded)
        providers.merge_versions(tx, source, MERGED)
    files_before = list_expired_version_files()
    with warehouse.transaction() as tx:
        providers.merge_versions(tx, source, MERGED_AGAIN)

    dimension_df = warehouse.read(DIM_PROVIDER, ENGINEER)
    assert files_before and files_before < list_expired_version_files()
    # Only the NPI with conflicting source rows (two states) changes again in the second merge.
    assert collect_sorted_rows(
        dimension_df.filter("provider_key > 9").select("provider_key", "npi")
    ) == [
        *[(10, 2), (11, 5), (12, 5), (13, 6)],
        *[(14, 5), (15, 5)],
    ]
    assert history.get_version_history(dimension_df, 2).collect() == [
        (2, 2, "Retrained", "Cardiology", "NY", SEEDED, SEEDED, False),
        (10, 2, "Retrained", "Neurology", "NY", MERGED, OPEN_END_DATE, True),
    ]


def test_strict_merge_is_idempotent(warehouse, seeded, source):
    deduplicated_df = source.filter("state <> 'NV'")
    results = []
    with warehouse.transaction() as tx:
        tx.replace(DIM_PROVIDER, seeded)
        for run_date in (MERGED, MERGED_AGAIN):
            providers.merge_versions(tx, deduplicated_df, run_date, scd2.STRICT_RULES)
            results.append(collect_sorted_rows(tx.read(DIM_PROVIDER)))
    assert results[0] == results[1]
    assert sorted(row[1] for row in results[0] if row[-1]) == [1, 2, 3, 4, 5, 6, 8]


def test_inferred_versions_are_built_without_joining_unaggregated_claims(
    spark, tmp_path, seeded, written_plans
):
    # Synthetic claims. Only NPI 1 has a version in the dimension.
    columns = ("npi", "specialty", "state", "reporting_year")
    claims = [
        *[(1, "Cardiology", "NY", 2025)] * 500,
        *[(20, "Urology", "TX", 2023)] * 500,
        (20, "Oncology", "CA", 2022),
        (20, "Oncology", "CA", 2025),
        (21, None, "WY", 2024),
        (21, "Oncology", None, 2024),
        (21, "Cardiology", "NY", 2024),
        (None, "Urology", "NV", 2025),
    ]
    write_extract(
        tmp_path, CLAIM_HISTORY, (dict(zip(columns, claim)) for claim in claims)
    )

    inferred_df = scd2.build_inferred_versions(
        seeded, CLAIM_HISTORY.read(spark, str(tmp_path))
    )

    assert collect_sorted_rows(inferred_df) == [
        (10, None, None, "Urology", "NV", date(2025, 1, 1), OPEN_END_DATE, True),
        (
            11,
            20,
            "Unknown prescriber 20",
            "Oncology",
            "CA",
            date(2022, 1, 1),
            OPEN_END_DATE,
            True,
        ),
        (
            12,
            21,
            "Unknown prescriber 21",
            "Oncology",
            None,
            date(2024, 1, 1),
            OPEN_END_DATE,
            True,
        ),
    ]
    (claims_plan,) = [plan for plan in written_plans if CLAIM_HISTORY.name in plan]
    assert "partial_min" in claims_plan and "Join" not in claims_plan
