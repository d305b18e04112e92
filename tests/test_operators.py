"""Tests for options and edge cases of the star schema, report and data quality operators."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimloom.operators import disclosure, drift, quality, reports, spend, star
from claimloom.operators.identity import connected_components
from claimloom.operators.staging import stage_claims, stage_prescribers
from claimloom.tables import DIM_DRUG, FCT_CLAIMS
from tests.support import (
    assert_same_rows,
    create_df,
    create_raw_claims_df,
    make_raw_row,
    collect_sorted_rows,
)


@pytest.mark.parametrize(("match_unnamed_drugs", "fact_rows"), [(False, 2), (True, 4)])
def test_claim_joins_to_every_provider_record_for_its_npi_but_one_drug_key(
    spark, match_unnamed_drugs, fact_rows
):
    raw_df = create_raw_claims_df(
        spark, make_raw_row(), make_raw_row(prscrbr_city="Oakby", gnrc_name=" ")
    )
    drug_rows = [
        (1, "ZORVAX", "ZORVASTATIN"),
        (2, "ZORVAX", "ZORVASTATIN"),
        (3, "ZORVAX", None),
    ]
    fact_df = star.build_claim_fact(
        stage_claims(raw_df),
        create_df(spark, DIM_DRUG.ddl, drug_rows),
        star.build_provider_records(stage_prescribers(raw_df)),
        2026,
        match_unnamed_drugs=match_unnamed_drugs,
    )
    assert (
        collect_sorted_rows(fact_df.select("drug_key"))
        == [(1,), (1,), (3,), (3,)][:fact_rows]
    )


def test_existing_drugs_are_not_reinserted(spark):
    claims_df = stage_claims(
        create_raw_claims_df(
            spark, make_raw_row(), make_raw_row(brnd_name=" ", gnrc_name=None)
        )
    )
    drugs_df = star.build_drug_dimension(claims_df)
    assert collect_sorted_rows(drugs_df) == [
        (1, None, None, "N"),
        (2, "ZORVAX", "ZORVASTATIN", "N"),
    ]
    assert star.find_new_drugs(drugs_df, claims_df).isEmpty()


@pytest.mark.parametrize(
    ("consecutive_only", "after_gap"), [(False, -100.0), (True, None)]
)
def test_yoy_change_across_missing_year(spark, consecutive_only, after_gap):
    volume_rows = [(1, 2021, 20_000), (1, 2022, 20_201), (1, 2024, 0), (1, 2025, 5)]
    yoy_df = reports.yoy_drug_volume(
        create_df(
            spark,
            "drug_key bigint, reporting_year int, claim_count bigint",
            volume_rows,
        ),
        create_df(spark, DIM_DRUG.ddl, [(1, None)]),
        consecutive_only=consecutive_only,
    )
    assert collect_sorted_rows(yoy_df.select("reporting_year", "yoy_pct_change")) == [
        (2021, None),
        (2022, 1.01),
        (2024, after_gap),
        (2025, None),
    ]


@pytest.mark.parametrize(
    ("check", "checked", "failed", "rate", "status"),
    [
        (quality.NULL_NPI_CHECK, 200, 1, "0.50", "PASS"),
        (quality.NULL_NPI_CHECK, 100_001, 1000, "1.00", "PASS"),
        (quality.NULL_NPI_CHECK, 100, 1, "1.00", "FAIL"),
        (quality.NEGATIVE_COST_CHECK, 800, 0, "0.00", "PASS"),
        (quality.NEGATIVE_COST_CHECK, 800, 1, "0.13", "FAIL"),
    ],
)
def test_row_check_status_at_threshold(spark, check, checked, failed, rate, status):
    result_df = check.count_failures(spark.range(checked), F.col("id") < failed)
    assert collect_sorted_rows(result_df) == [
        (check.name, check.layer, checked, failed, Decimal(rate), status)
    ]


@pytest.mark.parametrize(
    ("source", "target", "rate", "status"),
    [
        (2000, 1001, Decimal("49.95"), "PASS"),
        (1000, 2000, Decimal(100), "WARN"),
        (0, 0, None, "PASS"),
    ],
)
def test_reconciliation_status_at_threshold(spark, source, target, rate, status):
    result = quality.ROW_RECONCILIATION.reconcile(
        spark.range(source), spark.range(target)
    ).first()
    assert result[2:] == (source, abs(source - target), rate, status)


def test_single_suppressed_cell_triggers_complementary_suppression_by_state_and_specialty(
    spark,
):
    cell_sizes_by_state = {
        "NY": (10, 11, 12),
        "CA": (13, 30, 14),
        "TX": (40, 15, 16),
        "WA": (50,),
        None: (60,),
    }
    rows = [
        (npi, 1, state, f"Specialty {specialty_index}", 1, 1, 1.0, 1, 2025)
        for state, cell_sizes in cell_sizes_by_state.items()
        for specialty_index, size in enumerate(cell_sizes)
        for npi in range(size)
    ]
    rows.append((1, 1, "NY", None, 1, 1, 1.0, 1, 2024))
    summary_df = disclosure.build_public_summary(
        create_df(spark, FCT_CLAIMS.ddl, rows + rows)
    )
    assert_same_rows(
        summary_df.select("state", "withheld", "prescribers", "total_cost"),
        [
            ("NY", "*", None, None),
            *[("NY", "*", None, None), ("NY", "#", None, None), ("NY", None, 12, 24.0)],
            *[("CA", "#", None, None), ("CA", None, 30, 60.0), ("CA", "#", None, None)],
            *[("TX", None, 40, 80.0), ("TX", "#", None, None), ("TX", "#", None, None)],
            *[("WA", None, 50, 100.0), (None, None, 60, 120.0)],
        ],
    )


def test_spend_change_is_decomposed_by_driver(spark):
    # Drug 1 goes from 10 claims at $10 to 15 at $12, drug 2 is withdrawn and drug 3 launched.
    rows = [
        (1, 2024, 10, 100.0),
        (1, 2025, 15, 180.0),
        (2, 2024, 1, 7.0),
        (3, 2025, 1, 9.0),
    ]
    schema = "drug_key bigint, reporting_year int, claim_count bigint, total_drug_cost double"
    fact_df = create_df(spark, schema, rows).withColumn("state", F.lit("NY"))
    assert collect_sorted_rows(spend.change_breakdown(fact_df)) == [
        (2025, "NY", 107, 189, 9, -7, 50, 30)
    ]


def test_drift_check_flags_only_rescaled_costs_and_missing_state(spark):
    rows = [
        (n, 1, ("NY", None)[n % 2], "Urology", 20, 0, 80.0 + n, 600, 2025)
        for n in range(400)
    ]
    baseline_df = create_df(spark, FCT_CLAIMS.ddl, rows)
    drifted_df = baseline_df.filter("state = 'NY'").withColumn(
        "total_drug_cost", F.col("total_drug_cost") * 100
    )

    def get_drifted_features(claims_df) -> set[str]:
        return {
            r.feature
            for r in drift.compute_psi(baseline_df, claims_df).collect()
            if r.status != "PASS"
        }

    assert get_drifted_features(baseline_df.unionByName(baseline_df)) == set()
    assert get_drifted_features(drifted_df) == {"state", "cost_per_claim"}
    assert len(get_drifted_features(baseline_df.limit(0))) == 5


def test_connected_components_on_long_chain_with_permuted_ids(spark):
    chain = [1 + i * 37 % 101 for i in range(101)]
    edges = [*zip(chain, chain[1:]), (500, 400), (500, 400), (600, 600)]
    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(
        connected_components(edges_df),
        [*((node, 1) for node in range(2, 102)), (500, 400)],
    )
