"""Tests that data quality checks on stored layers return exact counts without a full scan."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from claimloom.plans import checks
from claimloom.tables import FCT_CLAIMS, RAW_CLAIMS, STG_CLAIMS
from tests.handwritten import make_claim_row
from tests.support import (
    create_df,
    create_raw_claims_df,
    make_raw_row,
    count_scanned_rows,
    collect_sorted_rows,
)


def counts(results_df: DataFrame) -> list[tuple]:
    """Return (checked, failed) record counts for the cost, NPI and reconciliation checks."""
    rows = collect_sorted_rows(
        results_df.select("check_name", "records_checked", "records_failed")
    )
    return [row[1:] for row in rows]


def test_checks_scan_only_page_with_negative_cost(spark, warehouse, monkeypatch):
    def fake_log_results(tx, *result_dfs, at):
        return reduce(DataFrame.unionByName, result_dfs)

    monkeypatch.setattr(checks, "log_results", fake_log_results)
    claims = [
        make_claim_row(cost=-1 if n == 700 else n % 2, state=f"{n:04}")
        for n in range(4000)
    ]
    with warehouse.transaction() as tx:
        tx.replace(RAW_CLAIMS, create_raw_claims_df(spark, *[make_raw_row()] * 900))
        tx.replace(STG_CLAIMS, create_df(spark, STG_CLAIMS.ddl, [(1,)] * 800))
        tx.replace(FCT_CLAIMS, create_df(spark, FCT_CLAIMS.ddl, claims), len(claims))
        results_df = checks.log_all_checks(tx)

    assert counts(results_df) == [(4000, 1), (0, None), (900, 100)]
    for table, page_rows in ((RAW_CLAIMS, 0), (STG_CLAIMS, 0), (FCT_CLAIMS, 500)):
        files = warehouse.read(table).inputFiles()
        assert count_scanned_rows(results_df, table) == len(files) + page_rows


def test_checks_count_null_duplicate_and_edge_case_rows(spark, warehouse, tmp_path):
    costs = [None, float("nan"), float("-inf"), -5e-324, 0.0, -0.0, -1.0, -1.0]
    fact_df = create_df(
        spark,
        FCT_CLAIMS.ddl,
        [{"total_drug_cost": cost, "reporting_year": 2025} for cost in costs],
    )
    fact_df.write.parquet(attached_path := str(tmp_path / "attached"))
    with warehouse.transaction() as tx:
        tx.replace(
            RAW_CLAIMS, create_raw_claims_df(spark, {}, make_raw_row(), make_raw_row())
        )
        tx.replace(STG_CLAIMS, create_df(spark, STG_CLAIMS.ddl, [{}] * 5))
        tx.replace(FCT_CLAIMS, fact_df, len(costs))
        assert counts(checks.log_all_checks(tx)) == [(8, 4), (0, None), (3, 2)]
        tx.attach(FCT_CLAIMS, attached_path)
        assert counts(checks.log_all_checks(tx)) == [(16, 8), (0, None), (3, 2)]


@pytest.mark.parametrize("with_files", [False, True])
def test_empty_layers_report_zero_records_checked(
    spark, warehouse, tmp_path, with_files
):
    with warehouse.transaction() as tx:
        for table in (RAW_CLAIMS, STG_CLAIMS, FCT_CLAIMS):
            tx.truncate(table)
            if with_files:
                create_df(spark, table.ddl, []).write.parquet(
                    path := str(tmp_path / table.name)
                )
                tx.attach(table, path)
        assert counts(checks.log_all_checks(tx)) == [(0, None), (0, None), (0, 0)]
