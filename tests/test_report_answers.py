"""Tests for tie, null and boundary handling in reports and spend analyses, using synthetic rows."""

from __future__ import annotations

from claimloom.queries import estimates, reports, spend
from tests.handwritten import make_claim_row, version
from tests.support import assert_same_rows, collect_sorted_rows

BRAND, GENERIC, UNNAMED, UNKNOWN = 1, 2, 3, 99
DRUGS = [(BRAND, "ZORVAX", "ZORVA"), (GENERIC, "ZORVA", "ZORVA"), (UNNAMED, None, None)]


def make_prescriber_extracts(
    *prescribers: tuple[str | None, str | None, float]
) -> dict[str, list]:
    """Build claim and provider extracts with one prescriber per (state, name, spend) tuple."""
    return {
        "claim_history": [
            make_claim_row(npi, cost) for npi, (_, _, cost) in enumerate(prescribers)
        ],
        "provider_versions": [
            version(npi, npi, state=state, name=name)
            for npi, (state, name, _) in enumerate(prescribers)
        ],
    }


def test_top_prescribers_report_returns_twenty_rows_with_nulls_last(ask):
    tied = [("AK", name, 5) for name in (None, "a", "Z")]
    others = [
        (state, f"P{rank}", 100 - rank)
        for state in (None, "NY")
        for rank in range(1, 13)
    ]
    report_df = ask(
        reports.top_prescribers_report,
        **make_prescriber_extracts(*tied, ("AK", "B", 4), *others),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            report_df["row_no", "state", "provider_name", "spend_rank"]
        )
    ] == [
        *[("AK", "Z", 1), ("AK", "a", 1), ("AK", None, 1), ("AK", "B", 2)],
        *(("NY", f"P{rank}", rank) for rank in range(1, 11)),
        *((None, f"P{rank}", rank) for rank in range(1, 7)),
    ]


def test_rank_overflow_guard_flags_only_exact_ties(ask):
    prescribers = [
        (state, f"P{n}", 10 + n) for state in ("NY", None) for n in range(10)
    ]
    extracts = make_prescriber_extracts(
        *prescribers, ("NY", "Eleventh", 9.99), (None, "Tied", 10)
    )
    assert collect_sorted_rows(ask(reports.rank_overflow_guard, **extracts)) == [
        (None, 11, True),
        ("NY", 10, False),
    ]


def test_brand_ratios_count_unnamed_drugs_as_brands_and_round_half_up(ask):
    claims = [
        make_claim_row(drug=UNNAMED, claims=1, specialty=None),
        make_claim_row(drug=GENERIC, claims=31, specialty=None),
        make_claim_row(drug=UNKNOWN, claims=50, specialty=None),
        make_claim_row(claims=0),
    ]
    ratios_df = ask(
        reports.specialty_brand_ratios, claim_history=claims, drug_catalog=DRUGS
    )
    assert collect_sorted_rows(ratios_df) == [
        (None, 1, 31, 0.0313),
        ("Urology", 0, 0, None),
    ]


def test_top_specialties_require_over_100_brand_or_generic_claims(ask):
    claims = [
        *(
            make_claim_row(drug=drug, claims=100, specialty="Small")
            for drug in (BRAND, GENERIC)
        ),
        *(make_claim_row(claims=101, specialty=name) for name in (None, "b", "C")),
        *(
            make_claim_row(drug=GENERIC, claims=101, specialty=f"G{n:02}")
            for n in range(13)
        ),
    ]
    top_df = ask(
        reports.top_brand_specialties, claim_history=claims, drug_catalog=DRUGS
    )
    expected_names = ["C", "b", None, *(f"G{n:02}" for n in range(12))]
    assert collect_sorted_rows(top_df.select("row_no", "specialty")) == list(
        enumerate(expected_names, start=1)
    )


def test_rollup_grain_distinguishes_null_state_from_subtotal(ask):
    claims = [make_claim_row(cost=0.1), make_claim_row(cost=0.2, state=None)]
    assert collect_sorted_rows(
        ask(spend.spend_rollup, claim_history=claims).drop("reporting_year")
    ) == [
        ("specialty", None, "Urology", 2, 1, 2, 0.3),
        ("state", None, None, 1, 1, 1, 0.2),
        ("state", "NY", None, 1, 1, 1, 0.1),
        ("state_specialty", None, "Urology", 1, 1, 1, 0.2),
        ("state_specialty", "NY", "Urology", 1, 1, 1, 0.1),
        ("year", None, None, 2, 1, 2, 0.3),
    ]


def test_drug_spend_share_uses_specialty_total_and_is_null_when_total_is_zero(ask):
    costs = [34, 11, 11, 9, 8, 7, 6, 5, 4, 3, 1.5, 0.5]
    drugs = [(key, None, f"S{key}") for key in range(12)] + [(50, "NAMELESS", None)]
    claims = [
        *(make_claim_row(cost=cost, drug=key) for key, cost in enumerate(costs)),
        make_claim_row(cost=900, drug=50),
        *(make_claim_row(cost=cost, specialty=None) for cost in (5, -5)),
    ]
    top_df = ask(spend.top_drugs_by_specialty, claim_history=claims, drug_catalog=drugs)
    urology_rows = [
        ("Urology", rank, cost / 100)
        for rank, cost in zip([1, 2, *range(2, 11)], costs)
    ]
    assert_same_rows(
        top_df["specialty", "spend_rank", "spend_share"],
        [(None, 1, None), *urology_rows],
    )


def test_previous_rank_uses_only_prior_year_and_includes_ranks_outside_top_ten(ask):
    claims = [
        make_claim_row(npi, 100 - npi, state=None, year=2024) for npi in range(1, 13)
    ]
    claims += [
        make_claim_row(12, 7, state=None),
        make_claim_row(20, 7, state=None),
        make_claim_row(1, 6, state=None),
    ]
    claims += [make_claim_row(2), make_claim_row(20, state=None, year=2023)]
    movement_df = ask(spend.prescriber_rank_movement, claim_history=claims).filter(
        "reporting_year = 2025"
    )
    assert collect_sorted_rows(
        movement_df.select("npi", "spend_rank", "previous_rank", "places_gained")
    ) == [
        (1, 2, 1, -1),
        (2, 1, None, None),
        (12, 1, 12, 11),
        (20, 1, None, None),
    ]


def test_yoy_spend_compares_only_consecutive_years_present_in_data(ask):
    rows = [(1, 2022, 9), (1, 2024, 8), (1, 2025, 10), (2, 2024, 4), (3, 2025, 5)]
    rows += [(4, 2024, 0), (4, 2025, 1)]
    claims = [
        make_claim_row(cost=cost, drug=drug, year=year, state=None)
        for drug, year, cost in rows
    ]
    assert collect_sorted_rows(
        ask(spend.yoy_state_drug_spend, claim_history=claims).drop("state")
    ) == [
        (1, 2025, 10, 8, "continued", 25),
        (2, 2025, 0, 4, "stopped", -100),
        (3, 2025, 5, 0, "started", None),
        (4, 2025, 1, 0, "continued", None),
    ]


def test_spend_concentration_accepts_exactly_half_and_excludes_refunds(ask):
    claims = [make_claim_row(npi, cost) for npi, cost in enumerate([3, 1, 1, 1, 0, -4])]
    claims += [make_claim_row(npi, 2, state=None) for npi in range(3)]
    assert_same_rows(
        ask(spend.spend_concentration, claim_history=claims),
        [(2025, "NY", 4, 6.0, 1, 0.25), (2025, None, 3, 6.0, 2, 0.0)],
    )


def test_generic_savings_require_same_year_price_and_can_be_negative(ask):
    claims = [
        *[
            make_claim_row(cost=10, drug=GENERIC, days=1),
            make_claim_row(cost=10, drug=GENERIC, days=9),
        ],
        *[
            make_claim_row(cost=0, drug=GENERIC, days=50),
            make_claim_row(cost=70, drug=GENERIC, days=0),
        ],
        *[
            make_claim_row(cost=50, days=5),
            make_claim_row(cost=1, days=2, specialty=None),
            make_claim_row(year=2024),
        ],
    ]
    assert_same_rows(
        ask(spend.generic_savings, claim_history=claims, drug_catalog=DRUGS),
        [(2025, "Urology", 1, 50.0, 10.0, 40.0), (2025, None, 1, 1.0, 4.0, -3.0)],
    )


def test_cost_outliers_exceed_five_times_lower_median_and_require_ten_peers(ask):
    peer_costs = [1, 1, 1, 1, 1, 2, 2, 5, 5.01]
    claims = [
        *(make_claim_row(npi, cost) for npi, cost in enumerate(peer_costs)),
        make_claim_row(9, 10.01, claims=2),
    ]
    claims += [
        make_claim_row(npi, cost, drug=2) for npi, cost in enumerate([*[1] * 8, 99, 0])
    ]
    assert collect_sorted_rows(ask(spend.cost_outliers, claim_history=claims)) == [
        (2025, 1, 8, 501, 100, 10)
    ]


def test_spend_restatement_uses_current_version_with_highest_key(ask):
    versions = [
        version(1),
        version(2, state=None),
        version(3, state="TX", current=False),
    ]
    claims = [
        make_claim_row(cost=0.1),
        make_claim_row(cost=0.2),
        make_claim_row(state=None),
        make_claim_row(npi=2),
    ]
    restated_df = ask(
        spend.spend_restatement, claim_history=claims, provider_versions=versions
    )
    assert collect_sorted_rows(restated_df) == [
        (2025, None, None, False, 1, 1),
        (2025, "NY", None, True, 1, 0.3),
    ]


def test_cost_index_adjusts_for_drug_mix(ask):
    claims = [
        make_claim_row(1, 10),
        make_claim_row(1, 100, drug=2),
        make_claim_row(2, 30),
        make_claim_row(2, 300, drug=2),
    ]
    claims += [
        make_claim_row(3, 7000, drug=3),
        make_claim_row(1, -5),
        make_claim_row(4, 9, claims=0),
    ]
    assert_same_rows(
        ask(estimates.drug_mix_cost_index, claim_history=claims),
        [(1, 110.0, 220.0, 0.5), (2, 330.0, 220.0, 1.5), (3, 7000.0, 7000.0, 1.0)],
    )


def test_forecast_skips_missing_years_and_is_clamped_at_zero(ask):
    rows = [
        (1, 2022, 10),
        (1, 2025, 5),
        (1, 2025, 6),
        (2, 2024, 30),
        (2, 2025, 10),
        (3, 2022, 7),
    ]
    claims = [
        make_claim_row(drug=drug, year=year, claims=count, state=None)
        for drug, year, count in rows
    ]
    assert collect_sorted_rows(
        ask(estimates.drug_volume_forecast, claim_history=claims)
    ) == [
        (None, 1, 2, 0.3333, 11.3333),
        (None, 2, 2, -20, 0),
        (None, 3, 1, 0, 7),
    ]
