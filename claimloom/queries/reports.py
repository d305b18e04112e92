"""Standard reports over the stored fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import reports, scd2, star
from claimloom.operators.ordering import latest_per_key
from claimloom.plans import views
from claimloom.queries.release import ANALYST, ENGINEER, create_scratch_warehouse
from claimloom.sources.extracts import CLAIM_HISTORY, DRUG_CATALOG, PROVIDER_VERSIONS


def top_prescribers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescribers ranked in each state's top ten by drug spend, with names unmasked.

    Spend covers all years and is attributed to the prescriber's current version. Ties share a rank,
    and prescribers with the same name, state and specialty are aggregated together.
    """
    return _read_view(spark, data_dir, views.TOP_PRESCRIBERS, ENGINEER)


def masked_top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top prescriber view for a restricted role, with names masked before aggregation.

    Each row covers a whole specialty within a state, so neither totals nor ranks identify a person.
    """
    return _read_view(spark, data_dir, views.TOP_PRESCRIBERS, ANALYST)


def top_prescribers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the top prescriber view, ordered by state and rank."""
    return reports.top_prescribers_page(top_prescribers_by_state(spark, data_dir))


def rank_overflow_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top prescriber rows per state and flag states where ties produce more than ten.

    A consumer that expects ten rows per state can check this first.
    """
    return reports.top_rank_tie_counts(top_prescribers_by_state(spark, data_dir))


def top_prescribers_by_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top prescribers grouped by NPI rather than name, counting each claim once.

    An NPI with multiple current versions is reported under the latest one.
    """
    current_versions = scd2.get_current_versions(
        PROVIDER_VERSIONS.read(spark, data_dir)
    )
    latest_versions = latest_per_key(current_versions, ["npi"], ["provider_key"])
    fact = CLAIM_HISTORY.read(spark, data_dir)
    return reports.top_prescribers_by_state(fact, latest_versions, by_npi=True)


def specialty_brand_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of brand and generic claim counts per specialty.

    A high brand share indicates where generics could save the most. Claims for unknown drugs are
    excluded.
    """
    return _read_view(spark, data_dir, views.BRAND_RATIOS)


def top_brand_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen specialties with the highest brand share, excluding low-volume ones.

    A specialty needs over 100 brand or generic claims, so that small samples cannot dominate the
    ranking.
    """
    return reports.top_brand_specialties(specialty_brand_ratios(spark, data_dir))


def yoy_drug_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of annual claim volume and year-over-year change per drug.

    Each year is compared with the drug's most recent prior year with claims, even across a gap.
    """
    return _read_view(spark, data_dir, views.YOY_DRUG_VOLUME)


def claim_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored claim to its current provider version and its drug.

    This is the star join for ad hoc reports. Claims missing either match are dropped, and a claim
    with two current provider versions appears twice.
    """
    return star.build_claim_detail(
        CLAIM_HISTORY.read(spark, data_dir),
        scd2.get_current_versions(PROVIDER_VERSIONS.read(spark, data_dir)),
        DRUG_CATALOG.read(spark, data_dir),
    )


def _read_view(
    spark: SparkSession, data_dir: str, view: views.View, role: str | None = None
) -> DataFrame:
    extracts = [CLAIM_HISTORY, PROVIDER_VERSIONS, DRUG_CATALOG]
    return views.register_and_read_view(
        create_scratch_warehouse(spark, data_dir, attach=extracts), view, role
    )
