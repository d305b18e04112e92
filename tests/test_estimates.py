"""Tests for sketches and sampling against exact results computed in plain Python."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from claimloom.operators import sketches
from claimloom.operators.sampling import sample_prescribers
from claimloom.tables import FCT_CLAIMS
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def claims() -> list[dict]:
    """Generate claims with a hot NPI (a third of the rows), nulls, refunds, zeros and duplicates."""
    rng = random.Random(4)
    rows = []
    for _ in range(30_000):
        npi = (
            9_900_000_017
            if rng.random() < 1 / 3
            else 3_000_000_000 + rng.randrange(12_000)
        )
        rows.append(
            {
                "npi": npi,
                "drug_key": int(rng.paretovariate(0.7)),
                "state": ("NY", "NY", "CA", "", None)[npi % 5] if npi % 997 else "GU",
                "specialty": rng.choice(["Cardiology", "cardiology", None]),
                "claim_count": rng.choice([0, 11, 12, 40]),
                "total_drug_cost": round(rng.lognormvariate(5, 2) - 20, 2),
                "reporting_year": rng.choice([2024, 2025]),
            }
        )
    return rows + rows[:500]


@pytest.fixture(scope="module")
def fact(spark, claims):
    return create_df(spark, FCT_CLAIMS.ddl, claims).repartition(5)


def group_claims(claims: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for claim in claims:
        groups[tuple(claim[key] for key in keys)].append(claim)
    return groups


def test_prescriber_reach_is_within_five_percent(claims, fact):
    groups = group_claims(claims, "drug_key", "reporting_year")
    groups |= {
        (drug, None): rows for (drug,), rows in group_claims(claims, "drug_key").items()
    }
    estimates = {
        (drug, year): count
        for drug, year, count in collect_sorted_rows(sketches.prescriber_reach(fact))
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        assert estimates[key] == pytest.approx(
            len({row["npi"] for row in rows}), rel=0.05
        )


def test_quantile_rank_error_is_within_half_a_percent(claims, fact):
    groups = group_claims(
        [c for c in claims if c["claim_count"] > 0], "reporting_year", "specialty"
    )
    estimates = collect_sorted_rows(sketches.cost_quantiles(fact))
    assert len(estimates) == len(groups)
    for year, specialty, row_count, *quantiles in estimates:
        values = sorted(
            c["total_drug_cost"] / c["claim_count"] for c in groups[year, specialty]
        )
        assert row_count == len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = math.floor((q - 0.005) * row_count)
            high = math.ceil((q + 0.005) * row_count)
            assert values[low - 1] <= estimate <= values[high]


def test_hot_keys_include_frequent_values_and_exclude_rare_values(claims, fact):
    columns = ["npi", "drug_key", "state", "specialty"]
    exact_counts = Counter(
        (name, None if claim[name] is None else str(claim[name]))
        for claim in claims
        for name in columns
    )
    estimates = {
        (name, value): count
        for name, value, count in collect_sorted_rows(
            sketches.find_hot_keys(fact, columns)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(claims)
    } <= estimates.keys()
    assert ("state", None) in estimates
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * len(claims)
        assert abs(estimate - exact_counts[key]) <= 0.002 * len(claims)


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, claims, fact
):
    sampling_units = group_claims(claims, "state", "npi")
    stratum_sizes = Counter(state for state, _ in sampling_units)
    sample = collect_sorted_rows(sample_prescribers(fact))

    assert Counter(row[0] for row in sample) == {
        s: math.ceil(n / 20) for s, n in stratum_sizes.items()
    }
    for state, npi, stratum_size, row_count, total_cost in sample:
        assert (stratum_size, row_count) == (
            stratum_sizes[state],
            len(sampling_units[state, npi]),
        )
        assert total_cost == pytest.approx(
            sum(c["total_drug_cost"] for c in sampling_units[state, npi])
        )
    median_npi = statistics.median(npi for _, npi in sampling_units)
    assert 0.4 < statistics.mean(row[1] > median_npi for row in sample) < 0.6
    assert (
        collect_sorted_rows(
            sample_prescribers(create_df(spark, FCT_CLAIMS.ddl, reversed(claims)))
        )
        == sample
    )
    assert collect_sorted_rows(sample_prescribers(fact, seed=7)) != sample
