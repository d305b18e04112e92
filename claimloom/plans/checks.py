"""Data quality checks on the warehouse layers. Failures are logged, never raised."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import utc_now
from claimloom.operators.quality import (
    NEGATIVE_COST_CHECK,
    NULL_NPI_CHECK,
    ROW_RECONCILIATION,
    raw_check_results,
)
from claimloom.sources.warehouse import Snapshot, Transaction
from claimloom.tables import (
    DQ_RESULTS,
    FCT_CLAIMS,
    RAW_CLAIMS,
    STG_CLAIMS,
    STG_PRESCRIBERS,
)


def log_results(
    tx: Transaction, *results: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Append check results to the quality log and return the written rows. ``at`` defaults to now."""
    combined = reduce(DataFrame.unionByName, results)
    return tx.append(
        DQ_RESULTS, combined.withColumn("checked_at", F.lit(at or utc_now()))
    )


def log_reconciliation(tx: Transaction, at: datetime | None = None) -> DataFrame:
    """Reconcile raw and staging row counts and log the result."""
    return log_results(tx, _reconcile_row_counts(tx), at=at)


def log_all_checks(tx: Transaction, at: datetime | None = None) -> DataFrame:
    """Run and log the checks for null staged NPIs, negative fact costs and row count mismatches.

    A layer that has not been built is treated as empty, so it does not block the other checks.
    Claim table row counts come from Parquet footers, and the fact table scan reads only the pages
    that could contain a negative cost.
    """
    count_snapshot = tx.for_counting()
    return log_results(
        tx,
        NULL_NPI_CHECK.count_failures(
            tx.read_or_empty(STG_PRESCRIBERS), F.col("npi").isNull()
        ),
        NEGATIVE_COST_CHECK.count_failures(
            tx.read_or_empty(FCT_CLAIMS),
            # Same as < 0, but Parquet statistics store a minimum of 0 as -0.0, which sorts below 0.
            F.col("total_drug_cost") < -0.0,
            counted_in=count_snapshot.read_or_empty(FCT_CLAIMS),
        ),
        _reconcile_row_counts(count_snapshot),
        at=at,
    )


def log_delivery_checks(tx: Transaction, new_raw: DataFrame) -> DataFrame:
    """Run and log checks on newly loaded rows only, suffixing check names with ``_delivery``."""
    results = new_raw.agg(raw_check_results().alias("results")).select(
        F.inline("results")
    )
    check_name = F.concat("check_name", F.lit("_delivery"))
    return log_results(tx, results.withColumn("check_name", check_name))


def reset_log(tx: Transaction) -> None:
    """Truncate the quality log. Earlier snapshots retain the old results."""
    tx.truncate(DQ_RESULTS)


def _reconcile_row_counts(snapshot: Snapshot) -> DataFrame:
    return ROW_RECONCILIATION.reconcile(
        snapshot.read(RAW_CLAIMS), snapshot.read_or_empty(STG_CLAIMS)
    )
