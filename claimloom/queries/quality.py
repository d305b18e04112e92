"""Data quality checks, their log, and audits of rows dropped or duplicated between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import audits, drift, quality
from claimloom.operators.staging import (
    stage_claims,
    stage_prescribers,
    state_and_specialty_columns,
)
from claimloom.operators.star import drop_null_drug_names
from claimloom.plans import checks, jobs, views
from claimloom.queries.release import (
    REPORTING_YEAR,
    create_scratch_warehouse,
    get_release_settings,
)
from claimloom.sources.extracts import (
    CLAIM_HISTORY,
    DQ_LOG,
    DRUG_CATALOG,
    PROVIDER_VERSIONS,
    RAW_CLAIMS,
)


def dq_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, check it, and return the three results appended to the log.

    The checks cover the null NPI rate in staging, negative costs in the fact table, and rows
    dropped between raw and staging. Failed checks are logged but do not abort the run.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=[DQ_LOG], attach=[RAW_CLAIMS]
    )
    jobs.rebuild_star(spark, get_release_settings(warehouse))
    with warehouse.transaction() as tx:
        return checks.log_all_checks(tx)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard view, with the latest result of each check.

    It shows the current health of the warehouse. If timestamps tie, the worst result takes
    precedence.
    """
    return views.register_and_read_view(
        create_scratch_warehouse(spark, data_dir, attach=[DQ_LOG]), views.SCORECARD
    )


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, run count and recovery time of each check's failure streaks.

    Each row is one incident. Warnings count as failures, and ``recovered_at`` is null for open
    incidents.
    """
    return quality.failure_streaks(DQ_LOG.read(spark, data_dir))


def row_loss_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, claims and cost dropped in the staging and fact layers, by reason.

    The reconciliation check only counts missing rows. This assigns each raw row exactly one
    outcome, so the five result rows sum to the release totals.
    """
    return audits.build_loss_waterfall(RAW_CLAIMS.read(spark, data_dir))


def provider_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescribers with multiple staged records and measure the fan-out in the fact table.

    Each extra record duplicates all claims for its NPI. Distinct counts of names, cities, states
    and specialties show which attributes conflict.
    """
    raw = RAW_CLAIMS.read(spark, data_dir)
    return audits.audit_provider_fanout(stage_prescribers(raw), stage_claims(raw))


def fact_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, the stored claims that dimension joins drop or duplicate in reports.

    ``lost_cost`` is the spend of claims with no matching drug or no current provider.
    """
    return audits.audit_fact_orphans(
        CLAIM_HISTORY.read(spark, data_dir),
        PROVIDER_VERSIONS.read(spark, data_dir),
        DRUG_CATALOG.read(spark, data_dir),
    )


def fact_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting claims per year, with the cost added by exact duplicates.

    The fact table has no primary key, so a file loaded twice would otherwise go undetected.
    """
    return audits.audit_fact_duplicates(CLAIM_HISTORY.read(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drugs each prescriber added, kept or dropped since the last stored year.

    Drugs are joined by name because new ones have no surrogate key yet. ``presence`` indicates
    whether the prescriber joined, stayed or left.
    """
    return audits.diff_releases(
        stage_claims(RAW_CLAIMS.read(spark, data_dir)),
        _read_prior_year_claims(spark, data_dir),
        DRUG_CATALOG.read(spark, data_dir),
    )


def release_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in state, specialty, volume and price distributions against the prior year.

    Run before loading the year. Each feature gets a population stability index (PSI) and a status
    of PASS, WARN or FAIL.
    """
    claims = stage_claims(
        RAW_CLAIMS.read(spark, data_dir), keep=state_and_specialty_columns()
    )
    return drift.compute_psi(
        _read_prior_year_claims(spark, data_dir), drop_null_drug_names(claims)
    )


def _read_prior_year_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return CLAIM_HISTORY.read(spark, data_dir).filter(
        F.col("reporting_year") == REPORTING_YEAR - 1
    )
