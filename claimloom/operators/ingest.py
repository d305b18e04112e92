"""Parse source file lines into raw rows, rejected lines and load reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.delimited import (
    COMMA,
    RELEASE_CSV,
    FileFormat,
    field_count,
    apply_null_markers,
    has_field_count,
    parse_fields,
)
from claimloom.functions.numbers import to_wide_integer
from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize
from claimloom.tables import RAW_CLAIMS, RELEASE_COLUMNS

# Per-file load statuses.
LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"

# SKIPPED: Spark ignores the file because of its name. WITHDRAWN: its loaded rows were removed.
SKIPPED, WITHDRAWN = "SKIPPED", "WITHDRAWN"


def parse_lines(lines: DataFrame, file_format: FileFormat = RELEASE_CSV) -> DataFrame:
    """Validate and parse each line independently.

    Expects ``file_name``, ``line_no``, ``line`` and optionally ``segment``. Valid lines are flagged
    ``accepted`` and populate the release columns. Rejected lines keep ``line`` and ``line_no``,
    and headers keep only their file name and segment.
    """
    if "segment" not in lines.columns:
        lines = lines.withColumn("segment", F.lit(0))
    line = F.col("line")
    accepted = F.col("accepted")
    delimiter = file_format.delimiter
    is_data = ~file_format.is_header(F.col("line_no"))
    value_cols = [
        apply_null_markers(F.col(f"fields.{name}"), file_format.null_words).alias(name)
        for name in RELEASE_COLUMNS
    ]
    return (
        lines.withColumn(
            "accepted", is_data & has_field_count(line, len(RELEASE_COLUMNS), delimiter)
        )
        .withColumn(
            "fields", F.when(accepted, parse_fields(line, RELEASE_COLUMNS, delimiter))
        )
        .select(
            "file_name",
            "segment",
            F.when(is_data & ~accepted, F.col("line_no")).alias("line_no"),
            F.when(is_data & ~accepted, line).alias("line"),
            *value_cols,
            "accepted",
        )
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the lines accepted by :func:`parse_lines` as raw rows."""
    return parsed.filter(F.col("accepted")).drop(
        "segment", "line_no", "line", "accepted"
    )


def count_lines_by_segment(parsed: DataFrame) -> DataFrame:
    """Count accepted, rejected and preceding data lines for each file segment."""
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parsed.groupBy("file_name", "segment")
        .agg(
            F.count_if("accepted").alias("good"),
            F.count("line_no").alias("rejected"),
            F.min("line_no").alias("first_rejected"),
        )
        .withColumn(
            "lines_before",
            F.zeroifnull(
                F.sum(F.col("good") + F.col("rejected")).over(preceding_window)
            ),
        )
    )


def get_rejected_lines(
    parsed: DataFrame, segment_counts: DataFrame | None = None, delimiter: str = COMMA
) -> DataFrame:
    """Return rejected lines with their line number and rejection reason.

    If lines are numbered per segment, ``segment_counts`` is needed to get file-level line numbers.
    """
    rejected = parsed.filter(~F.col("accepted") & F.col("line_no").isNotNull()).select(
        "file_name", "segment", "line_no", "line"
    )
    if segment_counts is not None:
        offsets = segment_counts.filter(F.col("rejected") > 0).select(
            "file_name", "segment", "lines_before"
        )
        rejected = lookup(rejected, offsets, ["file_name", "segment"]).withColumn(
            "line_no", F.col("line_no") + F.col("lines_before")
        )
    actual_count = F.col("field_count")
    expected_count = len(RELEASE_COLUMNS)
    reason = (
        F.when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
        .otherwise("bad_quote")
    )
    return rejected.withColumn(
        "field_count", field_count(F.col("line"), delimiter)
    ).select("file_name", "line_no", "line", reason.alias("reason"), "field_count")


def load_log_entries(
    segment_counts: DataFrame, loaded_at: datetime, batch_id: int | None = None
) -> DataFrame:
    """Build one load log row per file with its status and parsed, loaded and rejected counts."""
    loaded, errors = F.sum("good"), F.sum("rejected")
    status = (
        F.when(errors == 0, LOADED)
        .when(loaded == 0, LOAD_FAILED)
        .otherwise(PARTIALLY_LOADED)
    )
    return segment_counts.groupBy("file_name").agg(
        F.lit(RAW_CLAIMS.name).alias("table_name"),
        status.alias("status"),
        loaded.alias("row_count"),
        (loaded + errors).alias("row_parsed"),
        errors.alias("error_count"),
        F.min(F.col("first_rejected") + F.col("lines_before")).alias(
            "first_error_line"
        ),
        F.lit(loaded_at).alias("loaded_at"),
        F.lit(batch_id).alias("batch_id"),
    )


def get_completed_loads(load_log: DataFrame) -> DataFrame:
    """Return log entries for full or partial loads into the raw table, excluding failures."""
    return load_log.filter(
        (F.col("table_name") == RAW_CLAIMS.name)
        & F.col("status").isin(LOADED, PARTIALLY_LOADED)
    )


def get_active_loads(load_log: DataFrame) -> DataFrame:
    """Return files that were loaded and not later withdrawn, with a ``streamed`` flag."""
    status_changes = load_log.filter(
        (F.col("table_name") == RAW_CLAIMS.name)
        & F.col("status").isin(LOADED, PARTIALLY_LOADED, WITHDRAWN)
    )
    is_withdrawn = (F.col("status") == WITHDRAWN).alias("withdrawn")
    return (
        status_changes.groupBy("file_name")
        .agg(
            F.max(F.struct(F.zeroifnull("commit_no"), is_withdrawn, "batch_id")).alias(
                "last"
            )
        )
        .filter(~F.col("last.withdrawn"))
        .select("file_name", F.col("last.batch_id").isNotNull().alias("streamed"))
    )


def get_recent_loads(
    load_log: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(hours=2),
    table_name: str = RAW_CLAIMS.name,
) -> DataFrame:
    """Return a table's load attempts since ``now - lookback``, including retries and failures."""
    return load_log.filter(
        (F.col("table_name") == table_name)
        & (F.col("loaded_at") >= F.lit(now - lookback))
    ).select("file_name", "status", "row_count", "row_parsed", "error_count")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the earliest-arriving file with the same data lines in any order.

    Files are fingerprinted by their line count and three sums of 64-bit hashes derived from each
    line's SHA-256. Sums are order-independent, account for duplicate lines and are pre-aggregated
    before the shuffle. This avoids collecting a file in one task or comparing files pairwise.
    """
    is_data = F.col("digest").isNotNull()
    hashes = [
        F.when(is_data, to_wide_integer(F.xxhash64(F.lit(seed), "digest")))
        for seed in range(3)
    ]
    files = materialize(
        lines.withColumn("digest", F.when(F.col("line_no") != 1, F.sha2("line", 256)))
        .groupBy("file_name")
        .agg(
            F.count("digest").alias("data_lines"),
            F.concat_ws(":", *(F.sum(line_hash) for line_hash in hashes)).alias(
                "fingerprint"
            ),
            F.min("arrived_at").alias("arrived_at"),
        )
    )
    fingerprint_cols = ["data_lines", "fingerprint"]
    originals = files.groupBy(*fingerprint_cols).agg(
        F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original_file")
    )
    return lookup(files, originals, fingerprint_cols).select(
        "file_name",
        "data_lines",
        "original_file",
        (F.col("original_file") != F.col("file_name")).alias("is_resend"),
    )
