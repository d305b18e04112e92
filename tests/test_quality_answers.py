"""Tests for ties, nulls and boundary values in the audit and disclosure queries, on synthetic rows."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from claimloom.queries import disclosure, quality
from tests.handwritten import make_claim_row
from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    get_physical_plan,
    make_raw_row,
    collect_sorted_rows,
    utc,
)


def test_failure_streak_continues_until_all_results_in_a_run_pass(ask):
    runs = [
        (1, "WARN", 1),
        (2, "FAIL", 2),
        (2, "PASS", 9),
        (3, "PASS", 50),
        (4, "pass", None),
    ]
    log_rows = [
        ("costs", "fact", 1, 1, rate and Decimal(rate), status, utc(2026, 6, day))
        for day, status, rate in runs * 2
    ]
    assert collect_sorted_rows(ask(quality.dq_failure_streaks, dq_log=log_rows)) == [
        ("costs", utc(2026, 6, 1), utc(2026, 6, 2), 2, 9, utc(2026, 6, 3)),
        ("costs", utc(2026, 6, 4), utc(2026, 6, 4), 1, None, None),
    ]


def test_dropped_row_is_counted_under_first_failure_reason_only(ask):
    raw_rows = [
        make_raw_row(prscrbr_npi=None, brnd_name=None),
        make_raw_row(brnd_name=" ", gnrc_name=None, tot_clms="*"),
        make_raw_row(gnrc_name=""),
        *[make_raw_row(brnd_name="\t")] * 2,
    ]
    assert collect_sorted_rows(
        ask(quality.row_loss_waterfall, raw_claims=raw_rows)
    ) == [
        ("blank_brand", "fact", 1, 0, 100.25),
        ("kept", None, 2, 40, 200.5),
        ("no_generic", "fact", 1, 20, 100.25),
        ("null_brand", "staging", 0, 0, 0),
        ("null_npi", "staging", 1, 20, 100.25),
    ]


def test_null_state_causes_fanout_but_no_conflict(ask):
    raw_rows = [
        *[
            make_raw_row(prscrbr_npi="1", prscrbr_state_abrvtn=state)
            for state in ("NY", "ny ", None)
        ],
        *[
            make_raw_row(prscrbr_npi="2", prscrbr_type=specialty, gnrc_name=None)
            for specialty in "AB"
        ],
        *[make_raw_row(prscrbr_npi="3")] * 2,
    ]
    assert collect_sorted_rows(
        ask(quality.provider_fanout_audit, raw_claims=raw_rows)
    ) == [
        (1, 2, 1, 1, 2, 1, False, 3, 300.75, 300.75),
        (2, 2, 1, 1, 1, 2, True, 0, 0, 0),
    ]


def test_duplicate_audit_separates_exact_duplicates_from_key_conflicts_per_year(ask):
    history_rows = [
        *[make_claim_row(cost=0.1, state=None)] * 3,
        make_claim_row(cost=2),
        make_claim_row(drug=2),
        make_claim_row(year=2024),
    ]
    assert collect_sorted_rows(
        ask(quality.fact_duplicate_audit, claim_history=history_rows)
    ) == [
        (2024, 1, 1, 0, 0, 0),
        (2025, 5, 2, 2, 1, 0.2),
    ]


def test_release_diff_compares_against_named_drugs_from_latest_year(ask):
    drug_rows = [(1, "A", "X"), (2, "B", "X"), (3, "C", None), (4, "A", "X")]
    history_rows = [
        *(make_claim_row(1, drug=key) for key in (1, 2, 3, 4, 9)),
        make_claim_row(2),
        make_claim_row(3, year=2024),
    ]
    release_claims = [
        ("1", "a", "x"),
        ("1", "A", "Y"),
        ("2", "A", None),
        ("3", "A", "X"),
        ("3", "A", "X"),
    ]
    raw_rows = [
        make_raw_row(prscrbr_npi=npi, brnd_name=brand, gnrc_name=generic)
        for npi, brand, generic in release_claims
    ]
    diff_df = ask(
        quality.release_diff,
        raw_claims=raw_rows,
        claim_history=history_rows,
        drug_catalog=drug_rows,
    )
    assert collect_sorted_rows(diff_df) == [
        (1, "stayed", 1, 1, 1),
        (2, "left", 0, 0, 1),
        (3, "joined", 1, 0, 0),
    ]


def test_release_diff_shuffles_each_side_once_as_sets_per_npi(ask):
    drug_rows = [(1, "A", "X")]
    diff_df = ask(
        quality.release_diff,
        raw_claims=[make_raw_row()],
        claim_history=[make_claim_row()],
        drug_catalog=drug_rows,
    )
    plan = re.sub(r"#\d+L?", "", get_physical_plan(diff_df))
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == ["npi", "npi"]
    assert plan.count("partial_collect_set(drug_no") == 2


def test_release_diff_deduplicates_name_pairs_without_aggregating_catalog(ask):
    drug_rows = [
        (1, "A", "X"),
        (2, "A", "X"),
        (None, "A", "X"),
        (3, "B", "X"),
        (3, "B", "X"),
    ]
    history_rows = [make_claim_row(1, drug=key) for key in (1, 2, 3, 3)]
    raw_rows = [
        make_raw_row(prscrbr_npi="1", brnd_name="A", gnrc_name=generic)
        for generic in ("X", "X", None)
    ]
    diff_df = ask(
        quality.release_diff,
        raw_claims=raw_rows,
        claim_history=history_rows,
        drug_catalog=drug_rows,
    )
    assert "HashAggregate(keys=[drug_name" not in get_physical_plan(diff_df)
    assert collect_sorted_rows(diff_df) == [(1, "stayed", 0, 1, 1)]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_release_diff_matches_on_names_despite_null_and_duplicate_keys(
    spark, ask, settings
):
    drug_rows = [
        (1, "A", "X"),
        (1, "A", "X"),
        (1, "B", "X"),
        (None, "C", "X"),
        (2, "", ""),
    ]
    history_rows = [
        make_claim_row(1),
        make_claim_row(1),
        make_claim_row(1, drug=None),
        make_claim_row(None, drug=2),
        make_claim_row(2, drug=None),
    ]
    release_drugs = [
        ("A", "X"),
        ("C", "X"),
        ("D", "EF"),
        ("DE", "F"),
        ("DE", "F"),
        (" ", "X"),
    ]
    raw_rows = [
        make_raw_row(prscrbr_npi="1", brnd_name=brand, gnrc_name=generic)
        for brand, generic in release_drugs
    ]
    raw_rows.append(make_raw_row(prscrbr_npi=None))
    with configured(spark, settings):
        assert collect_sorted_rows(ask(quality.release_diff)) == []
        assert collect_sorted_rows(ask(quality.release_diff, raw_claims=raw_rows)) == [
            (1, "joined", 4, 0, 0)
        ]
        diff_df = ask(
            quality.release_diff,
            raw_claims=raw_rows,
            claim_history=history_rows,
            drug_catalog=drug_rows,
        )
        assert collect_sorted_rows(diff_df) == [
            (None, "left", 0, 0, 1),
            (1, "stayed", 3, 1, 1),
        ]


def test_only_single_asterisk_widens_suppression_bounds(ask):
    raw_rows = [
        make_raw_row(gnrc_name=None, tot_benes=value)
        for value in ("12", "*", " * ", "**", None)
    ]
    assert collect_sorted_rows(
        ask(disclosure.suppression_bounds, raw_claims=raw_rows)
    ) == [("ZORVAX", None, 5, 2, 12, 14, 32)]


def test_senior_share_uses_counts_between_zero_and_total_claims_inclusive(ask):
    raw_rows = [
        make_raw_row(ge65_tot_clms=value)
        for value in ("0", "20", "20", "21", "-1", None)
    ]
    raw_rows.append(make_raw_row(ge65_tot_clms="5", ge65_sprsn_flag="#"))
    assert collect_sorted_rows(
        ask(disclosure.senior_claim_share, raw_claims=raw_rows)
    ) == [("ZORVASTATIN", 7, 3, 2, 60, 40, 0.6667)]
