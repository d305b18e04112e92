"""Tests for clustering the fact table to enable data skipping."""

from __future__ import annotations

from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.operators import reports, star
from claimloom.plans import facts
from claimloom.queries.star import TARGET_SCAN_FRACTION, clustered_scan_fraction
from claimloom.sources.extracts import CLAIM_HISTORY
from claimloom.sources.layout import cluster_by_range, target_file_count, measure_scan
from claimloom.tables import DIM_DRUG, DIM_PROVIDER, FCT_CLAIMS, STG_CLAIMS, Table
from tests.support import (
    configured,
    get_physical_plan,
    collect_sorted_rows,
    write_extract,
)


def generate_table_df(spark, table: Table, size: int, **column_exprs: str):
    """Generate rows for ``table`` from SQL expressions over ``id``. Omitted columns are null."""
    columns = {name: F.expr(column_exprs.get(name, "NULL")) for name in table.columns}
    return table.conform(spark.range(size).withColumns(columns))


def read_parquet_metadata(df) -> list[pq.FileMetaData]:
    return [pq.read_metadata(urlsplit(uri).path) for uri in df.inputFiles()]


def test_clustering_reduces_scan_fraction_below_target(spark, tmp_path):
    # Parquet pages are read in full, so a table with only a hundred pages would miss the target.
    states = ["NY", None, "", *(f"S{i}" for i in range(20))]
    specialties = ["Internal Medicine", None, "A/B", "Oncology", "Urology"]
    rows = [
        (n, 1, states[n % 23], specialties[n % 5], 1, 1, 1.0, 1, 2024 + n % 2)
        for n in range(230_000)
    ]
    write_extract(tmp_path, CLAIM_HISTORY, rows)

    layouts = {
        row.layout: row
        for row in clustered_scan_fraction(spark, str(tmp_path)).collect()
    }

    for row in layouts.values():
        assert (row.table_rows, row.rows_matched) == (230_000, 2000)
        assert (
            row.rows_matched
            <= row.rows_read
            == round(row.scan_fraction * row.table_rows)
        )
    assert (
        layouts["unclustered"].scan_fraction == 1
        and not layouts["unclustered"].meets_target
    )
    assert (
        layouts["clustered"].scan_fraction < TARGET_SCAN_FRACTION
        and layouts["clustered"].meets_target
    )


def test_empty_fact_table_scans_no_rows(spark, empty_dir):
    metrics_df = clustered_scan_fraction(spark, empty_dir).select(
        "rows_read", "scan_fraction"
    )
    assert collect_sorted_rows(metrics_df) == [(0, 0.0), (0, 0.0)]


def test_skewed_clustering_key_is_split_across_partitions(spark):
    df = spark.range(8000).select(F.lit("NY").alias("state"), "id")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            cluster_by_range(df, ["state"]).groupBy(F.spark_partition_id()).count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 3000


def test_target_file_count_avoids_small_and_oversized_files(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert [
            target_file_count(spark, row_count) for row_count in (0, 10**8, 10**12)
        ] == [1, 200, 50_001]


def test_slice_totals_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    totals_df = reports.slice_totals(CLAIM_HISTORY.read(spark, odd_dir), "NY", "Mail")
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(totals_df)
    assert "EqualTo(state,NY), EqualTo(specialty,Mail)" in plan
    assert (
        "struct<state:string,specialty:string,claim_count:bigint,total_drug_cost:double>"
        in plan
    )


@pytest.mark.parametrize("size", [3_000, 300_000])
def test_page_and_row_group_layout_is_independent_of_table_size(spark, warehouse, size):
    df = generate_table_df(
        spark, FCT_CLAIMS, size, state="lpad(id, 6, '0')", reporting_year="2026"
    )
    with warehouse.transaction() as tx:
        facts.write_clustered_fact(tx, df)
    fact_df = warehouse.read(FCT_CLAIMS)
    assert {metadata.num_row_groups for metadata in read_parquet_metadata(fact_df)} == {
        1
    }
    assert measure_scan(fact_df, F.col("state") == "000700").rows_read == 500


@pytest.mark.parametrize("broadcast_limit", ["32m", "-1"])
def test_fact_load_runs_one_count_pass_and_one_join_pass(
    spark, warehouse, written_plans, broadcast_limit
):
    drug_exprs = {"drug_name": "'A'", "generic_name": "id % 2"}
    skewed_npi = "if(id % 3 = 0, 7, id % 2000)"
    provider_exprs = {
        "state": "nullif(id % 10, 0)",
        "specialty": "id % 3",
        "is_current": "true",
    }
    claims_df = generate_table_df(
        spark, STG_CLAIMS, 60_000, npi=skewed_npi, claim_count="id", **drug_exprs
    )
    with warehouse.transaction() as tx:
        tx.replace(STG_CLAIMS, claims_df)
        tx.replace(
            DIM_DRUG, generate_table_df(spark, DIM_DRUG, 2, drug_key="id", **drug_exprs)
        )
        tx.replace(
            DIM_PROVIDER,
            generate_table_df(
                spark, DIM_PROVIDER, 2100, npi="id % 1990", **provider_exprs
            ),
        )
    written_plans.clear()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.shuffle.partitions": "10",
    }
    with configured(spark, conf), warehouse.transaction() as tx:
        facts.replace_year(tx, 2026)

    count_plan, join_plan = [plan for plan in written_plans if STG_CLAIMS.name in plan]
    assert count_plan.count(STG_CLAIMS.name) == join_plan.count(STG_CLAIMS.name) == 1
    assert "claim_count" not in count_plan and "rangepartitioning" not in join_plan
    assert ("_salt" in join_plan) == (broadcast_limit == "-1")
    fact_df = warehouse.read(FCT_CLAIMS)
    expected_df = star.build_claim_fact(
        *map(warehouse.read, (STG_CLAIMS, DIM_DRUG, DIM_PROVIDER)), 2026
    )
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(expected_df)
    assert (
        max(metadata.num_rows for metadata in read_parquet_metadata(fact_df))
        < fact_df.count() / 8
    )
    assert (
        measure_scan(fact_df, reports.slice_filter("4", "2")).fraction
        < TARGET_SCAN_FRACTION
    )
