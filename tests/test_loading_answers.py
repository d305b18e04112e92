"""Tests for ties, nulls and boundary values in the loading and staging queries, on synthetic rows."""

from __future__ import annotations

from claimloom.queries import loading, staging, star, streams
from tests.handwritten import version
from tests.support import assert_same_rows, make_raw_row, collect_sorted_rows, utc


def make_load_log_row(
    file_name, at, row_count=1, status="LOADED", table="raw_claims", errors=None
) -> tuple:
    return (file_name, table, status, row_count, None, errors, at)


def test_recent_loads_have_inclusive_two_hour_lookback_and_no_upper_bound(ask):
    log_rows = [
        make_load_log_row("too early", utc(2026, 6, 30, 21, 59, 59, 999_999)),
        *[make_load_log_row("on the border", utc(2026, 6, 30, 22))] * 2,
        make_load_log_row("after now", utc(2026, 7, 9), 0, "LOAD_FAILED"),
        make_load_log_row("other table", utc(2026, 6, 30, 23), table="RAW_CLAIMS"),
    ]
    assert collect_sorted_rows(ask(loading.recent_load_history, load_log=log_rows)) == [
        ("after now", "LOAD_FAILED", 0, None, None),
        *[("on the border", "LOADED", 1, None, None)] * 2,
    ]


def test_resent_file_detection_ignores_headers_and_order_but_not_duplicate_lines(ask):
    files = {
        ("z", 1): ["header", "x", "x", "y"],
        ("shuffled", 2): ["another header", "y", "x", "x"],
        ("headless", 2): [None, "x", "y", "x"],
        ("other repeats", 1): ["header", "x", "y", "y"],
        ("empty b", 3): ["header"],
        ("empty a", 3): ["another header"],
    }
    landing_rows = [
        (file_name, line_no, line, utc(2026, 6, day))
        for (file_name, day), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    assert collect_sorted_rows(
        ask(loading.resent_file_detection, landing_lines=landing_rows)
    ) == [
        ("empty a", 0, "empty a", False),
        ("empty b", 0, "empty a", True),
        ("headless", 3, "z", True),
        ("other repeats", 3, "other repeats", False),
        ("shuffled", 3, "z", True),
        ("z", 3, "z", False),
    ]


def test_file_reconciliation_uses_latest_successful_log_entry(ask):
    start, later = utc(2026, 6, 28), utc(2026, 6, 29)
    log_rows = [
        *[
            make_load_log_row("ok", start, 9),
            make_load_log_row("ok", later, 1),
            make_load_log_row("ok", later, 2, "PARTIALLY_LOADED"),
        ],
        *[
            make_load_log_row("empty", start, 0),
            make_load_log_row("missing", start, 3),
            make_load_log_row("mismatch", start, 3),
        ],
        make_load_log_row("unlogged", utc(2026, 6, 27, 23, 59, 59)),
        make_load_log_row("unlogged", later, status="LOAD_FAILED"),
    ]
    raw_rows = [make_raw_row(file_name=name) for name in ("ok", "mismatch", "unlogged")]
    raw_rows.append(make_raw_row(file_name="ok", brnd_name=None))
    assert collect_sorted_rows(
        ask(loading.file_reconciliation, load_log=log_rows, raw_claims=raw_rows)
    ) == [
        ("empty", 0, 0, 0, "ok"),
        ("mismatch", 3, 1, 1, "mismatch"),
        ("missing", 3, 0, 0, "missing"),
        ("ok", 2, 2, 1, "ok"),
        ("unlogged", None, 1, 1, "unlogged"),
    ]


def test_completeness_counts_distinct_npis_without_normalizing(ask):
    raw_rows = [make_raw_row(prscrbr_npi=npi) for npi in ("7", "7", "07", " 7", None)]
    assert collect_sorted_rows(ask(loading.raw_completeness, raw_claims=raw_rows)) == [
        (5, 4, 3, 1)
    ]


def test_column_profile_treats_only_spaces_as_blank_and_measures_code_points(ask):
    raw_rows = [
        make_raw_row(prscrbr_city=city)
        for city in (None, "", "  ", "\t", "a", "a", "A", "😀😀😀")
    ]
    result_df = ask(loading.raw_column_profile, raw_claims=raw_rows)
    profile = {column: stats for column, *stats in collect_sorted_rows(result_df)}
    assert len(profile) == 22
    assert profile["prscrbr_city"] == [8, 1, 2, 6, 3]
    assert profile["ge65_tot_clms"] == [8, 8, 0, 0, None]


def test_measures_are_classified_by_sign_after_rounding(ask):
    values = (None, " ", " * ", "NaN", "1,200", "-0.5", "-0.4", "0", "0.4", "1E1")
    raw_rows = [
        make_raw_row(prscrbr_npi=None, tot_clms=value, tot_drug_cst=value)
        for value in values
    ]
    result_df = ask(loading.measure_cast_audit, raw_claims=raw_rows)
    counts_by_measure = {
        measure: counts for _, measure, *counts in collect_sorted_rows(result_df)
    }
    assert counts_by_measure["tot_clms"] == [2, 1, 2, 1, 3, 1]
    assert counts_by_measure["tot_drug_cst"] == [2, 1, 2, 2, 1, 2]


def test_upsert_keeps_latest_load_and_breaks_ties_by_file_then_claim_count(ask):
    raw_rows = [
        make_raw_row(
            gnrc_name=None, file_name="z", tot_clms="9", loaded_at=utc(2026, 6, 28)
        ),
        make_raw_row(gnrc_name=" ", file_name="B", tot_clms="8"),
        make_raw_row(gnrc_name=None, file_name="a", tot_clms="1", tot_drug_cst="99"),
        *[make_raw_row(gnrc_name=None, file_name="a", tot_clms="2", tot_drug_cst="5")]
        * 2,
    ]
    assert collect_sorted_rows(
        ask(staging.claim_corrections_upsert, raw_claims=raw_rows)
    ) == [(3000000001, "ZORVAX", None, 12, 2, 21.5, 600, 5.0, "a", 4)]


def test_layer_counts_reflect_dropped_rows_and_join_fanout(ask):
    raw_rows = [make_raw_row(), make_raw_row(), make_raw_row(prscrbr_city="Oak")]
    raw_rows += [make_raw_row(gnrc_name=None), make_raw_row(prscrbr_npi=None)]
    assert dict(
        collect_sorted_rows(ask(star.layer_row_counts, raw_claims=raw_rows))
    ) == {
        "raw_claims": 5,
        "stg_prescribers": 2,
        "stg_drug_claims": 4,
        "dim_provider": 2,
        "dim_drug": 2,
        "fct_claims": 6,
    }


def test_load_window_includes_start_and_excludes_end(ask):
    log_rows = [
        *[make_load_log_row("a", utc(2026, 6, 1, 1, 59, 59), 5)] * 2,
        make_load_log_row("b", utc(2026, 6, 1, 2), 0, "LOAD_FAILED", errors=7),
    ]
    assert_same_rows(
        ask(streams.stream_load_windows, load_log=log_rows).drop("table_name"),
        [
            (utc(2026, 6, 1, 0), 1, 0, 5, 0),
            (utc(2026, 6, 1, 1), 2, 1, 5, 7),
            (utc(2026, 6, 1, 2), 1, 1, 0, 7),
        ],
    )


def test_running_cost_totals_are_exact_and_handle_extreme_values(ask):
    costs = [("1", cost) for cost in ("1e14", "0.001", "0.1", "0.2", "-1e14")] + [
        ("2", "1e300")
    ]
    raw_rows = [make_raw_row(prscrbr_npi=npi, tot_drug_cst=cost) for npi, cost in costs]
    provider_rows = [version(1), version(2, 2, state="TX")]
    totals_df = ask(
        streams.stream_fact_totals, raw_claims=raw_rows, provider_versions=provider_rows
    )
    assert collect_sorted_rows(totals_df.select("state", "total_cost")) == [
        ("NY", 0.301),
        ("TX", 1e300),
    ]
