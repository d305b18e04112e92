"""Ingest landing files and validate the loaded data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.functions.dates import utc_now
from claimloom.functions.delimited import FileFormat
from claimloom.operators import audits, ingest, profiling
from claimloom.plans import load
from claimloom.queries.release import (
    ENGINEER,
    RELEASE_START,
    RUN_TIME,
    create_scratch_warehouse,
    restore_landing_folder,
)
from claimloom.session import run_concurrently
from claimloom.sources.extracts import LANDING_LINES, LOAD_LOG, RAW_CLAIMS
from claimloom.sources.landing import LandingFolder

_REPORT_COLUMNS = (
    "file_name",
    "status",
    "row_count",
    "row_parsed",
    "error_count",
    "first_error_line",
)


def raw_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the landing files, skipping malformed lines, and return the raw table.

    All fields are loaded as strings, so no value can fail a load and casts can be rerun later.
    Rejected lines and one log entry per file are committed in the same transaction as the rows.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as tx:
        load.reload_folder(tx, restore_landing_folder(spark, data_dir))
    return warehouse.read(tables.RAW_CLAIMS, ENGINEER).select(
        "file_name", *tables.RELEASE_COLUMNS
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load's quarantined lines with their file, line number and rejection reason.

    This lets a supplier be sent the exact lines to fix. The reason is bad_quote, too_few_fields or
    too_many_fields, and the field count is null for lines with malformed quotes.
    """
    rejected_df = ingest.get_rejected_lines(
        ingest.parse_lines(LANDING_LINES.read(spark, data_dir))
    )
    with create_scratch_warehouse(spark, data_dir).transaction() as tx:
        appended_df = tx.append(
            tables.LOAD_REJECTS, rejected_df.withColumn("loaded_at", F.lit(utc_now()))
        )
    return appended_df.drop("loaded_at")


def load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's load status and line counts, as appended to the load log.

    The status is LOADED if no lines are rejected, LOAD_FAILED if all are rejected, and
    PARTIALLY_LOADED otherwise. Later loads use this status to determine which files are new.
    """
    line_counts = ingest.count_lines_by_segment(
        ingest.parse_lines(LANDING_LINES.read(spark, data_dir))
    )
    with create_scratch_warehouse(spark, data_dir).transaction() as tx:
        appended_df = load.append_load_log(
            tx, ingest.load_log_entries(line_counts, utc_now())
        )
    return appended_df.select(*_REPORT_COLUMNS)


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load twice and return each file's first-run result and raw row count.

    Files are skipped by name based on the load log, so the load is idempotent and safe to rerun.
    ``raw_rows`` is counted after both runs and shows that the second added nothing.
    """
    warehouse, landing = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, data_dir, copy=[RAW_CLAIMS, LOAD_LOG]),
        lambda: restore_landing_folder(spark, data_dir),
    )
    first_run = load.load_new_files(warehouse, landing)
    load.load_new_files(warehouse, landing)
    raw_row_counts = warehouse.read(tables.RAW_CLAIMS).groupBy("file_name").count()
    return (
        LANDING_LINES.read(spark, data_dir)
        .select("file_name")
        .distinct()
        .join(first_run, "file_name", "left")
        .join(raw_row_counts, "file_name", "left")
        .select(
            "file_name",
            F.col("status").isNull().alias("skipped"),
            F.zeroifnull("row_count").alias("rows_added"),
            F.zeroifnull("error_count").alias("rows_rejected"),
            F.zeroifnull("count").alias("raw_rows"),
        )
    )


def failed_file_reload(
    spark: SparkSession, data_dir: str, *, delimiter: str = ";"
) -> DataFrame:
    """Load the landing files, retry failed files with ``delimiter`` and return the retry report.

    A file exported with a different delimiter fails entirely. The retry loads it without requiring
    a resend and without rereading files that are already loaded.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    landing = restore_landing_folder(spark, data_dir)
    with warehouse.transaction() as tx:
        load.reload_folder(tx, landing)
    retry_landing = LandingFolder(spark, landing.path, FileFormat("retry", delimiter))
    return load.load_new_files(warehouse, retry_landing).select(*_REPORT_COLUMNS)


def recent_load_history(
    spark: SparkSession, data_dir: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the raw table's load attempts since two hours before ``now``.

    This is the first check after a load, so failures and retries are listed as they were logged.
    """
    return ingest.get_recent_loads(LOAD_LOG.read(spark, data_dir), now)


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landing files that duplicate an earlier file's content under a different name.

    Loads identify files by name, so a renamed copy would double-count its claims. The comparison
    ignores the header and line order, and treats the first file to arrive as the original.
    """
    return ingest.find_duplicate_files(LANDING_LINES.read(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row count of each file in the release against the load log.

    A file's latest successful entry is compared with the raw table. The verdict is ok, unlogged,
    missing or mismatch, and ``staged_rows`` counts the rows that pass the staging filter.
    """
    return audits.reconcile_files(
        LOAD_LOG.read(spark, data_dir), RAW_CLAIMS.read(spark, data_dir), RELEASE_START
    )


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-row preview of the raw table."""
    return profiling.preview(RAW_CLAIMS.read(spark, data_dir))


def raw_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and completeness metrics for the prescriber NPI.

    NPIs are compared as raw strings, so padded and unpadded forms count as distinct values.
    """
    return profiling.profile_npi_completeness(RAW_CLAIMS.read(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts and maximum length of each release column.

    This exposes empty or misaligned columns before staging hides them with default values.
    """
    return profiling.profile_columns(
        RAW_CLAIMS.read(spark, data_dir), tables.RELEASE_COLUMNS
    )


def measure_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by category per file and measure, to audit what staging would coerce to zero.

    This distinguishes suppressed counts, which are expected, from unparseable numbers, which are
    not. The six counts in each result row sum to the file's row count.
    """
    return profiling.profile_measures(RAW_CLAIMS.read(spark, data_dir))
