"""Compare every built-in query that is expressible in SQL with its reference SQL in DuckDB."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from claimloom.queries import (
    disclosure,
    disclosure_sql,
    estimates,
    estimates_sql,
    loading,
    loading_sql,
    operations,
    operations_sql,
    providers,
    providers_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    reports,
    reports_sql,
    spend,
    spend_sql,
    staging,
    staging_sql,
    star,
    star_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)

EXPECTED_SQL = {
    loading.raw_file_load: loading_sql.VALID_ROWS,
    loading.load_rejects: loading_sql.REJECTED_LINES,
    loading.load_file_report: loading_sql.FILE_REPORT,
    loading.incremental_file_load: loading_sql.INCREMENTAL_LOAD,
    loading.failed_file_reload: loading_sql.SEMICOLON_RETRY_REPORT,
    loading.recent_load_history: loading_sql.RECENT_LOADS,
    loading.resent_file_detection: loading_sql.RESENT_FILES,
    loading.file_reconciliation: loading_sql.FILE_RECONCILIATION,
    loading.raw_completeness: loading_sql.NPI_COMPLETENESS,
    loading.raw_column_profile: loading_sql.COLUMN_PROFILE,
    loading.measure_cast_audit: loading_sql.MEASURE_CLASSES,
    staging.stage_prescribers: staging_sql.STAGED_PRESCRIBERS,
    staging.stage_claims: staging_sql.STAGED_CLAIMS,
    staging.claims_quarantine: staging_sql.QUARANTINED_ROWS,
    staging.claim_corrections_upsert: staging_sql.CORRECTED_CLAIMS,
    star.provider_dim_type1: star_sql.FLAT_PROVIDER_DIMENSION,
    star.drug_dim_build: star_sql.DRUG_DIMENSION,
    star.drug_dim_upsert: star_sql.UPSERTED_DRUG_DIMENSION,
    star.star_schema_build: star_sql.RELEASE_FACT,
    star.layer_row_counts: star_sql.LAYER_ROW_COUNTS,
    star.warehouse_full_build: star_sql.TOP_PRESCRIBERS_OF_LANDED_FILES,
    star.fact_year_load: star_sql.TOTALS_AFTER_YEAR_LOAD,
    star.fact_clustered_write: star_sql.CLUSTER_TOTALS,
    star.clustered_slice_totals: star_sql.SLICE_TOTALS,
    providers.scd2_seed: providers_sql.SEEDED_DIMENSION,
    providers.scd2_merge: providers_sql.MERGED_DIMENSION,
    providers.scd2_merge_one_current: providers_sql.STRICTLY_MERGED_DIMENSION,
    providers.scd2_change_preview: providers_sql.MERGE_PREVIEW,
    providers.scd2_rebuild_from_updates: providers_sql.HISTORY_FROM_UPDATES,
    providers.scd2_history_compaction: providers_sql.COMPACTED_DIMENSION,
    providers.scd2_history_repair: providers_sql.REPAIRED_DIMENSION,
    providers.provider_inferred_members: providers_sql.INFERRED_VERSIONS,
    providers.scd2_integrity_audit: providers_sql.INTEGRITY_PROBLEMS,
    providers.provider_version_timeline: providers_sql.VERSION_TIMELINE,
    providers.provider_headcount_by_month: providers_sql.MONTHLY_HEADCOUNT,
    providers.fact_point_in_time: providers_sql.CLAIMS_WITH_VALID_VERSION,
    providers.provider_masking_by_role: providers_sql.DIMENSION_BY_ROLE,
    refresh.scheduled_refresh: refresh_sql.ROWS_PER_NPI_AFTER_REFRESH,
    refresh.refresh_rollback_restart: refresh_sql.ROWS_AFTER_EACH_ATTEMPT,
    operations.checks_after_every_load: operations_sql.SCORECARD_AFTER_EACH_LOAD,
    operations.release_rollover: operations_sql.VOLUME_AFTER_TWO_RELEASES,
    operations.live_views_across_commit: operations_sql.VIEW_TOTALS_AROUND_YEAR_LOAD,
    operations.staging_corrections_merge: operations_sql.DIMENSION_AFTER_CORRECTIONS,
    operations.delivery_backout: operations_sql.FACT_AROUND_RETRACTION,
    quality.dq_scorecard: quality_sql.SCORECARD,
    quality.dq_failure_streaks: quality_sql.FAILURE_STREAKS,
    quality.row_loss_waterfall: quality_sql.LOSS_WATERFALL,
    quality.provider_fanout_audit: quality_sql.PROVIDER_FANOUT,
    quality.fact_orphan_audit: quality_sql.FACT_ORPHANS,
    quality.fact_duplicate_audit: quality_sql.FACT_DUPLICATES,
    quality.release_diff: quality_sql.RELEASE_DIFF,
    quality.release_drift_check: quality_sql.RELEASE_STABILITY,
    disclosure.suppression_bounds: disclosure_sql.SUPPRESSION_BOUNDS,
    disclosure.senior_claim_share: disclosure_sql.SENIOR_SHARE,
    disclosure.public_spend_summary: disclosure_sql.PUBLIC_SUMMARY,
    reports.top_prescribers_by_state: reports_sql.TOP_PRESCRIBERS,
    reports.masked_top_prescribers: reports_sql.MASKED_TOP_PRESCRIBERS,
    reports.top_prescribers_report: reports_sql.TOP_PRESCRIBERS_PAGE,
    reports.rank_overflow_guard: reports_sql.RANK_OVERFLOW,
    reports.top_prescribers_by_npi: reports_sql.TOP_PRESCRIBERS_BY_NPI,
    reports.specialty_brand_ratios: reports_sql.BRAND_RATIOS,
    reports.top_brand_specialties: reports_sql.TOP_BRAND_SPECIALTIES,
    reports.yoy_drug_volume: reports_sql.YOY_DRUG_VOLUME,
    reports.claim_detail: reports_sql.CLAIM_DETAIL,
    spend.spend_rollup: spend_sql.SPEND_ROLLUP,
    spend.top_drugs_by_specialty: spend_sql.TOP_SUBSTANCES,
    spend.prescriber_rank_movement: spend_sql.RANK_MOVEMENT,
    spend.yoy_state_drug_spend: spend_sql.YOY_STATE_DRUG_SPEND,
    spend.spend_change_breakdown: spend_sql.CHANGE_BREAKDOWN,
    spend.spend_concentration: spend_sql.CONCENTRATION,
    spend.generic_savings: spend_sql.GENERIC_SAVINGS,
    spend.cost_outliers: spend_sql.COST_OUTLIERS,
    spend.spend_restatement: spend_sql.SPEND_RESTATEMENT,
    estimates.provider_identity_groups: estimates_sql.IDENTITY_GROUPS,
    estimates.drug_mix_cost_index: estimates_sql.COST_INDEX,
    estimates.drug_volume_forecast: estimates_sql.VOLUME_FORECAST,
    streams.stream_file_load: streams_sql.STAGED_CLAIMS_OF_LANDED_FILES,
    streams.stream_fact_totals: streams_sql.RUNNING_TOTALS,
    streams.stream_provider_upsert: streams_sql.LATEST_PROVIDERS,
    streams.stream_dq_checks: streams_sql.FILE_CHECK_RESULTS,
    streams.stream_dq_scorecard: streams_sql.LIVE_SCORECARD,
    streams.stream_load_windows: streams_sql.LOAD_WINDOWS,
}

# These queries fall back to salted joins when a dimension is too large to broadcast.
JOIN_QUERIES = (
    loading.resent_file_detection,
    star.star_schema_build,
    providers.scd2_merge_one_current,
    providers.scd2_change_preview,
    providers.fact_point_in_time,
    providers.provider_inferred_members,
    quality.fact_orphan_audit,
    quality.release_diff,
    reports.top_prescribers_by_state,
    reports.claim_detail,
    spend.prescriber_rank_movement,
    spend.cost_outliers,
    estimates.provider_identity_groups,
    streams.stream_file_load,
)

# On empty tables, these queries must still return rows, or they branch on a count of 0.
GLOBAL_QUERIES = (
    loading.incremental_file_load,
    loading.raw_completeness,
    loading.raw_column_profile,
    star.drug_dim_upsert,
    providers.fact_point_in_time,
    quality.row_loss_waterfall,
    spend.yoy_state_drug_spend,
    estimates.provider_identity_groups,
    streams.stream_dq_checks,
)


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=_name)
def test_matches_sql_on_edge_cases(spark, odd_dir, written_plans, query):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, EXPECTED_SQL[query], odd_dir)
    for plan in (*written_plans, get_physical_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize("query", JOIN_QUERIES, ids=_name)
def test_matches_sql_on_edge_cases_without_broadcast(
    spark, odd_dir, no_broadcast, query
):
    assert_matches_sql(query(spark, odd_dir), EXPECTED_SQL[query], odd_dir)


@pytest.mark.parametrize("query", GLOBAL_QUERIES, ids=_name)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), EXPECTED_SQL[query], empty_dir)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_check_suite_records_run_timestamp(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    results_df = quality.dq_check_suite(spark, input_dir)
    assert_matches_sql(
        results_df.drop("checked_at"), quality_sql.CHECK_RESULTS, input_dir
    )
    age_seconds = F.unix_seconds(F.current_timestamp()) - F.unix_seconds("checked_at")
    assert results_df.filter(age_seconds.between(0, 600)).count() == 3


def test_streaming_scd2_merge_matches_batch_merge_per_run_date(spark, odd_dir):
    merge_sql = f"CREATE OR REPLACE TABLE dimension AS {streams_sql.MERGED_RUN}"
    with connect_duckdb(odd_dir) as conn:
        conn.execute("CREATE TABLE dimension AS FROM provider_versions")
        for (run_date,) in sorted(
            conn.sql("SELECT DISTINCT run_date FROM provider_updates").fetchall()
        ):
            conn.execute(merge_sql, {"run": run_date})
        expected = collect_sorted_rows(conn.table("dimension").to_arrow_table())
    assert_same_rows(streams.stream_scd2_merge(spark, odd_dir), expected)


def test_preview_returns_ten_rows_from_raw_claims(spark, odd_dir):
    preview_df = loading.raw_preview(spark, odd_dir)
    with connect_duckdb(odd_dir) as conn:
        source_rows = conn.sql(
            f"SELECT {', '.join(preview_df.columns)} FROM raw_claims"
        ).fetchall()
    preview_rows = collect_sorted_rows(preview_df)
    assert len(preview_rows) == 10
    assert all(
        preview_rows.count(row) <= source_rows.count(row) for row in preview_rows
    )
