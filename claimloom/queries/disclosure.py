"""Analyse suppressed values in a release and apply cell suppression for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import disclosure
from claimloom.sources.extracts import CLAIM_HISTORY, RAW_CLAIMS


def suppression_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lower and upper bounds on each drug's true beneficiary total.

    A suppressed count represents 1 to 10 beneficiaries but is staged as 0, so reported totals are
    understated.
    """
    return disclosure.compute_suppression_bounds(RAW_CLAIMS.read(spark, data_dir))


def senior_claim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of claims for ages 65 and over per generic name, where disclosed.

    Rows whose senior claim count is suppressed or exceeds the total claim count are counted but
    excluded from the share.
    """
    return disclosure.compute_senior_share(RAW_CLAIMS.read(spark, data_dir))


def public_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals by state and specialty, with small cells suppressed for publication.

    A cell with fewer than 11 prescribers could identify an individual, so it shows a suppression
    flag instead of values. Complementary suppression is then applied until no suppressed cell can
    be derived from a state or specialty total.
    """
    return disclosure.build_public_summary(CLAIM_HISTORY.read(spark, data_dir))
