"""Merges and history queries for the SCD Type 2 provider dimension."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.functions.masking import NAME_MASK
from claimloom.operators import history, scd2, staging
from claimloom.operators.star import build_provider_records
from claimloom.plans import providers, stage
from claimloom.queries.release import (
    ANALYST,
    ENGINEER,
    HISTORY_START,
    RUN_DATE,
    create_scratch_warehouse,
)
from claimloom.sources.extracts import (
    CLAIM_HISTORY,
    PROVIDER_UPDATES,
    PROVIDER_VERSIONS,
    RAW_CLAIMS,
)


def scd2_seed(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Seed a new dimension with one current version per staged prescriber record.

    Surrogate keys start at 1. Every version is effective from ``run_date`` and open-ended.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    with warehouse.transaction() as tx:
        stage.rebuild_prescribers(tx)
        providers.seed(tx, run_date)
    return warehouse.read(tables.DIM_PROVIDER, ENGINEER)


def scd2_merge(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the release into the dimension, expiring changed rows and inserting new versions.

    A state or specialty change expires the current version the day before ``run_date`` and inserts
    a new one, preserving history for point-in-time reporting. Both happen in one commit.
    """
    return _run_provider_merge(spark, data_dir, run_date, scd2.STANDARD_RULES)


def scd2_merge_one_current(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the dimension after a strict merge, which leaves one current row per source NPI.

    The merge uses each NPI's most frequent record, applies null-safe change detection and expires
    NPIs missing from the release. It is idempotent and prevents fan-out in joins with claims.
    """
    return _run_provider_merge(spark, data_dir, run_date, scd2.STRICT_RULES)


def scd2_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge result for each NPI without modifying the dimension.

    Besides new, absent, changed and same, it reports two change types that a standard merge does
    not detect: null_change and renamed.
    """
    source = build_provider_records(
        staging.stage_prescribers(RAW_CLAIMS.read(spark, data_dir))
    )
    return scd2.preview_merge(PROVIDER_VERSIONS.read(spark, data_dir), source)


def scd2_rebuild_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild provider history from the update feed in event-time order.

    Incremental merges date late-arriving updates by arrival time; this uses the change time. Only
    the last update per day is kept, and only a state or specialty change starts a new version.
    """
    history_df = history.rebuild_from_updates(PROVIDER_UPDATES.read(spark, data_dir))
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as tx:
        tx.replace(tables.PROVIDER_HISTORY, history_df)
    return warehouse.read(tables.PROVIDER_HISTORY, ENGINEER)


def scd2_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dimension by merging duplicate and unchanged versions.

    These versions result from repeated merges of conflicting records. The compacted copy covers
    the same dates for each NPI, state and specialty.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROVIDER_VERSIONS])
    with warehouse.transaction() as tx:
        providers.compact_history(tx)
    return warehouse.read(tables.DIM_PROVIDER_COMPACT, ENGINEER)


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after repairing gaps, overlaps and incorrect current flags.

    Each NPI then has at most one valid version on any date, so reports cannot double-count claims.
    ``retired_provider_keys`` maps the keys of removed versions to the surviving keys.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROVIDER_VERSIONS])
    with warehouse.transaction() as tx:
        providers.repair_history(tx)
    return warehouse.read(tables.DIM_PROVIDER, ENGINEER)


def provider_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return inferred members for NPIs in the fact table but not in the dimension.

    Reports join claims to a current version, so they silently drop the spend of NPIs without one.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=[PROVIDER_VERSIONS, CLAIM_HISTORY]
    )
    with warehouse.transaction() as tx:
        return providers.infer_missing(tx)


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions with invalid date ranges or incorrect current flags.

    These cause reports to drop or double-count claims. Returns one row per version and violation:
    inverted, wrong_flag, many_current, no_current, overlap or gap.
    """
    return history.find_integrity_violations(PROVIDER_VERSIONS.read(spark, data_dir))


def provider_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's versions in order, with the change type and days valid.

    Days are counted up to the day before the run, so open-ended versions have a finite duration.
    """
    return history.build_timeline(
        PROVIDER_VERSIONS.read(spark, data_dir), RUN_DATE - timedelta(days=1)
    )


def provider_headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prescribers and new arrivals per state at the start of each month.

    Counts use effective date ranges rather than current flags. An arrival is a prescriber who was
    not in that state a month earlier.
    """
    dimension = PROVIDER_VERSIONS.read(spark, data_dir)
    return history.compute_monthly_headcount(dimension, HISTORY_START, RUN_DATE)


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored claim to the provider version valid on 1 July of its reporting year.

    Each claim appears exactly once: if versions overlap, the latest effective date takes
    precedence, and unmatched claims get null provider columns.
    """
    return history.join_to_valid_version(
        CLAIM_HISTORY.read(spark, data_dir), PROVIDER_VERSIONS.read(spark, data_dir)
    )


def provider_masking_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension as read by each privileged role and one restricted role.

    Masking is applied at read time. Every role sees all rows, but a restricted role cannot even
    tell which names are null.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROVIDER_VERSIONS])
    role_dfs = (
        warehouse.read(tables.DIM_PROVIDER, role).withColumn("role_name", F.lit(role))
        for role in (*NAME_MASK.privileged_roles, ANALYST)
    )
    return reduce(DataFrame.unionByName, role_dfs).select(
        "role_name", "provider_key", "npi", "provider_name", "specialty", "state"
    )


def _run_provider_merge(
    spark: SparkSession, data_dir: str, run_date: date, rules: scd2.MergeRules
) -> DataFrame:
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=[PROVIDER_VERSIONS], attach=[RAW_CLAIMS]
    )
    with warehouse.transaction() as tx:
        stage.rebuild_prescribers(tx, one_per_npi=rules.one_current)
        providers.merge_versions(
            tx, providers.read_staged_providers(tx), run_date, rules
        )
    return warehouse.read(tables.DIM_PROVIDER, ENGINEER)
