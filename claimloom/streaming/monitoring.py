"""Streaming data quality checks and load monitoring.

These streams set no watermark: log rows arrive weeks late and must still be counted. Their
streaming state is one row per file or check. State that grows with the log is stored in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.dates import utc_now
from claimloom.operators import quality
from claimloom.operators.ingest import LOAD_FAILED
from claimloom.operators.ordering import max_row_by, latest_per_key
from claimloom.sources.scratch import materialize
from claimloom.sources.warehouse import Transaction, Warehouse
from claimloom.streaming.sink import create_transactional_writer
from claimloom.tables import (
    COUNTED_LOADS,
    DQ_FILE_RESULTS,
    LIVE_SCORECARD,
    LOAD_WINDOWS,
)


def check_files(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Log the cumulative results of the three quality checks for each file in a micro-batch."""
    file_results_df = raw.groupBy("file_name").agg(
        quality.raw_check_results().alias("results")
    )

    def log_results(tx: Transaction, updated_df: DataFrame, batch_id: int) -> None:
        audit_columns = {"checked_at": F.lit(utc_now()), "batch_id": F.lit(batch_id)}
        tx.append(
            DQ_FILE_RESULTS,
            updated_df.select("file_name", F.inline("results")).withColumns(
                audit_columns
            ),
        )

    return create_transactional_writer(
        file_results_df, warehouse, DQ_FILE_RESULTS.name, log_results
    )


def latest_file_results(file_log_df: DataFrame) -> DataFrame:
    """Return the latest result per file and check from the log written by :func:`check_files`."""
    latest_df = latest_per_key(file_log_df, ["file_name", "check_name"], ["batch_id"])
    return latest_df.drop("checked_at", "batch_id")


def live_scorecard(warehouse: Warehouse, results: DataFrame) -> DataStreamWriter:
    """Maintain each check's latest result, result count and last pass time."""
    passed_at = F.when(F.col("status") == quality.PASS, F.col("checked_at"))
    scorecard_df = (
        results.groupBy("check_name")
        .agg(
            max_row_by(quality.RESULT_ORDER).alias("latest"),
            F.count("*").alias("results_seen"),
            F.max(passed_at).alias("last_pass_at"),
        )
        .select("check_name", "latest.*", "results_seen", "last_pass_at")
    )

    def upsert(tx: Transaction, updated_df: DataFrame, _: int) -> None:
        tx.append(LIVE_SCORECARD, updated_df)

    return create_transactional_writer(
        scorecard_df, warehouse, LIVE_SCORECARD.name, upsert
    )


def load_windows(
    warehouse: Warehouse,
    load_log: DataFrame,
    length: str = "2 hours",
    step: str = "1 hour",
) -> DataStreamWriter:
    """Maintain load attempt and row counts per table and sliding window, ignoring duplicates.

    Each micro-batch is deduplicated against earlier entries, reading only those in its time range.
    """

    def append_window_counts(tx: Transaction, batch_df: DataFrame, _: int) -> None:
        loaded_at_micros = F.unix_micros("loaded_at")
        time_range = batch_df.agg(
            F.min(loaded_at_micros), F.max(loaded_at_micros)
        ).first()
        in_range = F.col("loaded_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in time_range)
        )
        counted_df = tx.read_or_empty(COUNTED_LOADS).filter(in_range)
        payload_json = F.to_json(F.struct(*batch_df.drop("loaded_at").columns))
        entries_df = batch_df.distinct().withColumn(
            "digest", F.unhex(F.sha2(payload_json, 256))
        )
        new_entries_df = materialize(
            entries_df.join(counted_df, list(COUNTED_LOADS.columns), "left_anti")
        )
        windows_df = new_entries_df.groupBy(
            F.window("loaded_at", length, step), "table_name"
        ).agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == LOAD_FAILED).alias("failed_attempts"),
            F.zeroifnull(F.sum("row_count")).alias("rows_loaded"),
            F.zeroifnull(F.sum("error_count")).alias("rows_rejected"),
        )
        tx.append(
            LOAD_WINDOWS, windows_df.withColumn("window_start", F.col("window.start"))
        )
        tx.append(COUNTED_LOADS, new_entries_df)

    return create_transactional_writer(
        load_log, warehouse, LOAD_WINDOWS.name, append_window_counts
    )
