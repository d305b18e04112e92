"""Streaming jobs that replay the extracts in micro-batches, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.operators.staging import CLAIM_SOURCE_COLUMNS
from claimloom.plans import jobs
from claimloom.queries.release import (
    ENGINEER,
    create_scratch_warehouse,
    get_release_settings,
)
from claimloom.sources.extracts import (
    DQ_LOG,
    LANDING_LINES,
    LOAD_LOG,
    PROVIDER_UPDATES,
    PROVIDER_VERSIONS,
    RAW_CLAIMS,
)
from claimloom.streaming import claims, monitoring, providers
from claimloom.streaming.replay import replay_files, replay_rows
from claimloom.streaming.sink import DEFAULT_STATE_PARTITIONS


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files from a watched folder and return the claim staging table.

    Each micro-batch commits its raw rows, rejects, log entries and staged claims atomically, so
    every line is loaded exactly once across restarts.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    staging_hook = jobs.get_post_load_hook("stage", get_release_settings(warehouse))
    replay_files(warehouse, LANDING_LINES.read(spark, data_dir), staging_hook)
    staged_df = warehouse.snapshot().read_or_empty(tables.STG_CLAIMS)
    return staged_df.select("file_name", *staged_df.drop("file_name").columns)


def stream_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full release and return the running totals by state and specialty.

    Dashboards can track a release during ingestion without waiting for the fact table to be built.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROVIDER_VERSIONS])
    replay_rows(claims.running_totals, warehouse, _read_claim_feed(spark, data_dir))
    return claims.with_total_cost(
        warehouse.snapshot().read_or_empty(tables.LIVE_TOTALS)
    )


def stream_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed in run date order and return the SCD Type 2 dimension.

    Each run applies its latest update per NPI in a single commit, using the standard merge rules.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[PROVIDER_VERSIONS])
    updates_df = PROVIDER_UPDATES.read(spark, data_dir)
    replay_rows(providers.merge_runs, warehouse, updates_df, delivery=F.col("run_date"))
    return warehouse.read(tables.DIM_PROVIDER, ENGINEER)


def stream_provider_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed and return the latest record for each prescriber.

    The table keeps no history. Updates may arrive out of order; any that are older than the stored
    record are ignored.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROVIDER_VERSIONS])
    replay_rows(
        providers.upsert_latest, warehouse, PROVIDER_UPDATES.read(spark, data_dir)
    )
    return warehouse.read(tables.PROVIDER_LATEST, ENGINEER).drop("update_id")


def stream_dq_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw claims and return each file's final results for the three quality checks.

    Per-file checks expose a bad file during ingestion, whereas release-level totals could mask it.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    raw_df = _read_claim_feed(spark, data_dir)
    replay_rows(
        monitoring.check_files, warehouse, raw_df, state_stores=DEFAULT_STATE_PARTITIONS
    )
    file_results_df = warehouse.snapshot().read_or_empty(tables.DQ_FILE_RESULTS)
    return monitoring.latest_file_results(file_results_df)


def stream_dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data quality log and return the live scorecard.

    Results may arrive out of order. A late result is counted but never overwrites a newer one.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    results_df = DQ_LOG.read(spark, data_dir)
    replay_rows(
        monitoring.live_scorecard,
        warehouse,
        results_df,
        state_stores=DEFAULT_STATE_PARTITIONS,
    )
    return warehouse.snapshot().read_or_empty(tables.LIVE_SCORECARD)


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load attempts and row counts per table over two-hour sliding windows.

    Windows slide by one hour, so failure spikes and gaps in activity surface quickly. Duplicate log
    entries are counted once.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_rows(monitoring.load_windows, warehouse, LOAD_LOG.read(spark, data_dir))
    return warehouse.snapshot().read_or_empty(tables.LOAD_WINDOWS)


def _read_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw claims, selecting only the columns used by the claim streams."""
    return RAW_CLAIMS.read(spark, data_dir).select("file_name", *CLAIM_SOURCE_COLUMNS)
