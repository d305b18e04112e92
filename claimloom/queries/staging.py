"""Queries that clean the raw release and load it into the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom import tables
from claimloom.plans import stage
from claimloom.queries.release import ENGINEER, create_scratch_warehouse
from claimloom.sources.extracts import RAW_CLAIMS


def stage_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of cleaned, deduplicated prescriber records.

    Strings are trimmed, blanks become null, and city and state are uppercased. A non-integer NPI
    fails the job and leaves the existing table unchanged.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    with warehouse.transaction() as tx:
        stage.rebuild_prescribers(tx)
    return warehouse.read(tables.STG_PRESCRIBERS, ENGINEER)


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of typed claims, setting suppressed or unparseable measures to zero.

    Rows without an NPI or brand name are dropped; duplicates are kept. Drug names are trimmed and
    uppercased so that variants of the same name map to one dimension row.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    with warehouse.transaction() as tx:
        stage.rebuild_claims(tx)
    return warehouse.read(tables.STG_CLAIMS).drop("file_name")


def claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid raw rows and return the quarantined rows with the rules they violate.

    Default staging sets invalid measures to zero and fails on an invalid NPI. This variant
    quarantines those rows unchanged, along with rows that lack a drug name or have a negative cost.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    with warehouse.transaction() as tx:
        stage.rebuild_screened_claims(tx)
    return warehouse.read(tables.QUARANTINED_CLAIMS).select(
        "file_name", "prscrbr_npi", "brnd_name", "gnrc_name", "tot_drug_cst", "reasons"
    )


def claim_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims by prescriber and drug, keeping the most recently loaded row.

    All measures come from that row, and ``rows_replaced`` counts the rows it supersedes.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    with warehouse.transaction() as tx:
        stage.rebuild_corrected_claims(tx)
    return warehouse.read(tables.CORRECTED_CLAIMS)
