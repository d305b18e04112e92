"""The scheduled refresh and a fault-injection test of its recovery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.plans import jobs
from claimloom.plans.steps import Phase, StepFailedError, run_phases
from claimloom.queries.release import create_scratch_warehouse, get_release_settings
from claimloom.sources.extracts import DQ_LOG, PROVIDER_VERSIONS, RAW_CLAIMS
from claimloom.sources.warehouse import Snapshot, Transaction, Warehouse


class InjectedFailure(RuntimeError):
    """Raised deliberately to test recovery from a failed step."""


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh and return committed row counts per NPI with the logged check result.

    The refresh rebuilds both staging tables, merges the provider dimension and logs how many raw
    rows staging dropped. It commits once, at the end, and does not modify the drug dimension or
    the fact table.
    """
    warehouse = _create_pre_refresh_warehouse(spark, data_dir)
    before = warehouse.snapshot()
    after = jobs.refresh(spark, get_release_settings(warehouse)).snapshot()
    check_result = after.written_since(before, tables.DQ_RESULTS).first()
    return (
        _row_counts(after, ["npi"])
        .filter(F.col("versions") > 0)
        .withColumn("records_failed", F.lit(check_result.records_failed).cast("bigint"))
        .withColumn("status", F.lit(check_result.status))
    )


def refresh_rollback_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed row counts after a failed refresh, its retry, and the next day's run.

    The first attempt fails at the worst point: after old versions are expired but before new ones
    are inserted. No partial writes may be visible, and the retry needs no cleanup.
    """
    warehouse = _create_pre_refresh_warehouse(spark, data_dir)
    settings = get_release_settings(warehouse)
    next_day_settings = replace(
        settings, run_date=settings.run_date + timedelta(days=1)
    )
    attempts = (
        _inject_failure_at(jobs.INSERT_STEP, jobs.refresh_phases(settings)),
        jobs.refresh_phases(settings),
        jobs.refresh_phases(next_day_settings),
    )
    attempt_dfs = []
    for attempt_no, phases in enumerate(attempts, start=1):
        before = warehouse.snapshot()
        try:
            run_phases(warehouse, phases)
        except StepFailedError as exc:
            if not isinstance(exc.__cause__, InjectedFailure):
                raise
        after = warehouse.snapshot()
        attempt_dfs.append(
            _row_counts(after, []).select(
                F.lit(attempt_no).alias("attempt"),
                F.lit(after.version > before.version).alias("committed"),
                "prescriber_rows",
                "claim_rows",
                F.col("versions").alias("dimension_rows"),
                F.col("current_versions").alias("current_rows"),
                after.read(tables.DQ_RESULTS)
                .agg(F.count("*"))
                .scalar()
                .alias("log_rows"),
            )
        )
    return reduce(DataFrame.unionByName, attempt_dfs)


def _create_pre_refresh_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return create_scratch_warehouse(
        spark, data_dir, copy=[PROVIDER_VERSIONS, DQ_LOG], attach=[RAW_CLAIMS]
    )


def _inject_failure_at(step: str, phases: Sequence[Phase]) -> list[Phase]:
    def raise_failure(_: Transaction) -> None:
        raise InjectedFailure(f"stopped on purpose before step '{step}'")

    return [
        {**phase, step: raise_failure} if step in phase else phase for phase in phases
    ]


def _row_counts(snapshot: Snapshot, keys: Sequence[str]) -> DataFrame:
    """Count rows per key in both staging tables and the dimension, with one shuffle and no join."""
    row_marker = F.lit(1)
    marker_dfs = (
        snapshot.read_or_empty(tables.STG_PRESCRIBERS).select(
            *keys, row_marker.alias("prescriber_rows")
        ),
        snapshot.read_or_empty(tables.STG_CLAIMS).select(
            *keys, row_marker.alias("claim_rows")
        ),
        snapshot.read(tables.DIM_PROVIDER).select(
            *keys,
            row_marker.alias("versions"),
            F.when(F.col("is_current"), 1).alias("current_versions"),
        ),
    )
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        marker_dfs,
    )
    return union_df.groupBy(*keys).agg(
        *(F.count(name).alias(name) for name in union_df.columns if name not in keys)
    )
