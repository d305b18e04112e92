"""Tests for ties, nulls and boundary cases in provider history queries, using synthetic rows."""

from __future__ import annotations

from datetime import date

from claimloom.functions.dates import OPEN_END_DATE
from claimloom.plans.providers import repair_history
from claimloom.queries import operations, providers
from claimloom.tables import DIM_PROVIDER, RETIRED_KEYS
from tests.handwritten import make_claim_row, version
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_row,
    collect_sorted_rows,
    utc,
)


def june(day: int) -> date:
    return date(2026, 6, day)


def update(update_id: int, at, state, specialty=None, name="Quill", npi=1) -> tuple:
    return (update_id, npi, name, None, None, state, specialty, at, date(2026, 8, 1))


def test_scd2_rebuild_keeps_latest_update_per_utc_day_and_versions_only_changes(ask):
    updates = [
        update(9, utc(2026, 6, 1, 1), "TX"),
        update(1, utc(2026, 6, 1, 23), "CA"),
        update(2, utc(2026, 6, 1, 23), "NY"),
        update(3, utc(2026, 6, 2), "NY", name="Renamed"),
        update(0, utc(2026, 6, 5), None, name=None),
        update(4, utc(2026, 6, 6), None),
    ]
    assert_same_rows(
        ask(providers.scd2_rebuild_from_updates, provider_updates=updates),
        [
            (1, "Quill", None, "NY", june(1), june(4), False),
            (1, "", None, None, june(5), OPEN_END_DATE, True),
        ],
    )


def test_compaction_merges_adjacent_ranges_but_not_across_gaps(ask):
    versions = [
        version(4, 1, june(1), june(5), current=True),
        version(2, 1, june(6), june(9)),
        version(3, 1, june(6), june(7), name=None),
        version(5, 1, june(11), june(11)),
        version(1, 1, june(10), june(9)),
        version(6, 1, june(10), june(10), state=None),
    ]
    assert collect_sorted_rows(
        ask(providers.scd2_history_compaction, provider_versions=versions)
    ) == [
        (*version(2, 1, june(1), june(9), name=None, current=True), 3),
        (*versions[3], 1),
        (*versions[5], 1),
    ]


def test_timeline_breaks_start_date_ties_by_key_and_caps_days_at_end_of_june(ask):
    versions = [
        version(5, 1, june(1), june(1)),
        version(2, 1, june(2), june(1), state=None),
        version(3, 1, june(2), june(20), state=None),
        version(4, 1, june(21), state=None, specialty=None),
        version(1, 1, date(2026, 7, 5)),
    ]
    timeline_df = ask(providers.provider_version_timeline, provider_versions=versions)
    columns = (
        "version_no",
        "provider_key",
        "previous_state",
        "change_kind",
        "days_valid",
    )
    assert collect_sorted_rows(timeline_df.select(*columns)) == [
        (1, 5, None, "first", 1),
        (2, 2, "NY", "state", 0),
        (3, 3, None, "none", 19),
        (4, 4, None, "specialty", 10),
        (5, 1, None, "both", 0),
    ]


def test_headcount_counts_providers_active_on_first_day_of_month(ask):
    january = date(2022, 1, 1)
    may = date(2026, 5, 1)
    july = date(2026, 7, 1)
    versions = [
        version(1, 1, may, june(1)),
        version(2, 1, may, may),
        version(3, 1, june(1), state=None),
        version(4, 2, june(2), june(30)),
        version(5, 3, date(2021, 12, 1), january),
    ]
    assert collect_sorted_rows(
        ask(providers.provider_headcount_by_month, provider_versions=versions)
    ) == [
        (january, "NY", 1, 0),
        (may, "NY", 1, 1),
        (june(1), None, 1, 1),
        (june(1), "NY", 1, 0),
        (july, None, 1, 0),
    ]


def test_point_in_time_join_uses_latest_version_effective_on_july_first(ask):
    versions = [
        version(9, 1, date(2022, 7, 2), date(2024, 7, 1)),
        version(1, 1, date(2023, 7, 1), date(2024, 6, 30), state="CA"),
        version(2, 1, date(2023, 7, 1), date(2023, 7, 1), state=None),
    ]
    claims = [make_claim_row(year=year) for year in (2022, 2023, 2024, 2024, 2025)]
    joined_df = ask(
        providers.fact_point_in_time, provider_versions=versions, claim_history=claims
    )
    assert collect_sorted_rows(
        joined_df.select("reporting_year", "provider_key", "state")
    ) == [
        (2022, None, None),
        (2023, 2, None),
        *[(2024, 9, "NY")] * 2,
        (2025, None, None),
    ]


def test_repair_history_keeps_current_row_and_maps_retired_keys(spark, warehouse):
    versions = [
        version(1, 1, june(1)),
        version(2, 1, june(1), june(9), state="CA"),
        version(3, 1, june(5), june(4), state="TX"),
    ]
    with warehouse.transaction() as tx:
        tx.replace(DIM_PROVIDER, create_df(spark, DIM_PROVIDER.ddl, versions))
        repair_history(tx)
    assert collect_sorted_rows(warehouse.snapshot().read(DIM_PROVIDER)) == versions[:1]
    assert collect_sorted_rows(warehouse.read(RETIRED_KEYS)) == [
        (2, 1, 1, "same_start"),
        (3, None, 1, "ends_before_start"),
    ]


def test_merge_applies_only_latest_correction_and_ignores_null_fields(ask):
    raw_rows = [
        make_raw_row(prscrbr_npi="1", prscrbr_state_abrvtn=state)
        for state in ("CA", "NY", None)
    ]
    updates = [
        update(1, utc(2026, 7, 2), "TX", "Oncology"),
        update(2, utc(2026, 7, 2), "CA"),
        update(3, utc(2026, 7, 2), "WA", npi=2),
    ]
    merged_df = ask(
        operations.staging_corrections_merge,
        raw_claims=raw_rows,
        provider_updates=updates,
        provider_versions=[version(1), version(2, 2)],
    )
    assert collect_sorted_rows(
        merged_df.select("npi", "state", "specialty", "expiry_date", "corrected_rows")
    ) == [
        *[(1, "CA", "Cardiology", OPEN_END_DATE, 2)] * 3,
        (1, "NY", "Urology", date(2026, 12, 31), 2),
        (2, "NY", "Urology", OPEN_END_DATE, 0),
    ]
