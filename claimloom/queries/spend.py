"""Spend analyses over the claim history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom import tables
from claimloom.operators import scd2, spend
from claimloom.plans import facts
from claimloom.queries.release import create_scratch_warehouse
from claimloom.sources.extracts import CLAIM_HISTORY, DRUG_CATALOG, PROVIDER_VERSIONS


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly spend summary by state and specialty, including all subtotals.

    Distinct prescriber counts are not additive, so every aggregation level is stored. ``grain``
    distinguishes a subtotal from a group whose state or specialty is null.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[CLAIM_HISTORY])
    with warehouse.transaction() as tx:
        facts.rebuild_summary(tx)
    return warehouse.read(tables.SPEND_SUMMARY)


def top_drugs_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the substances in the top ten spend ranks for each specialty and year.

    Brand and generic drugs are aggregated by generic name. ``spend_share`` is the substance's
    fraction of the specialty's spend.
    """
    return spend.top_substances(
        CLAIM_HISTORY.read(spark, data_dir), DRUG_CATALOG.read(spark, data_dir)
    )


def prescriber_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten NPIs per state and year, with their year-over-year rank change.

    A sharp rise warrants review, so the previous rank is included even if it was outside the top
    ten. It is null for prescribers who are new to the state.
    """
    return spend.rank_movement(CLAIM_HISTORY.read(spark, data_dir))


def yoy_state_drug_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend per drug and state with the previous calendar year.

    A drug present in only one of the two years is included and marked ``started`` or ``stopped``.
    """
    return spend.yoy_state_drug_spend(CLAIM_HISTORY.read(spark, data_dir))


def spend_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's spend change into launch, withdrawal, volume and price effects.

    The four effects sum to the year-over-year difference.
    """
    return spend.change_breakdown(CLAIM_HISTORY.read(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated spend is among prescribers for each state and year.

    The Gini index and the minimum number of prescribers accounting for half of the spend show
    whether reviewing a few prescribers would cover most of it.
    """
    return spend.concentration(CLAIM_HISTORY.read(spark, data_dir))


def generic_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate savings from generic substitution for each specialty and year.

    Brand day supply is repriced at that year's cost per day for generics of the same substance.
    Brands without a generic are excluded, and savings can be negative.
    """
    return spend.generic_savings(
        CLAIM_HISTORY.read(spark, data_dir), DRUG_CATALOG.read(spark, data_dir)
    )


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescribers whose cost per claim exceeds five times the peer median.

    Peers are all prescribers of the same drug in the same year, and at least ten are required. The
    median is exact and, unlike the mean, is robust to the outliers themselves.
    """
    return spend.cost_outliers(CLAIM_HISTORY.read(spark, data_dir))


def spend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical spend by the state at claim time and the prescriber's current state.

    This reconciles totals based on the fact table's state with those from views that take the
    state from the provider dimension.
    """
    return spend.restatement(
        CLAIM_HISTORY.read(spark, data_dir),
        scd2.get_current_versions(PROVIDER_VERSIONS.read(spark, data_dir)),
    )
