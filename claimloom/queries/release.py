"""Release settings and scratch warehouse helpers shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import staging, star
from claimloom.operators.joins import lookup
from claimloom.plans.adopt import import_extracts
from claimloom.session import run_concurrently
from claimloom.settings import Settings
from claimloom.sources.deliveries import DeliveryBatches
from claimloom.sources.extracts import LANDING_LINES, Extract
from claimloom.sources.landing import LandingFolder, write_deliveries
from claimloom.sources.scratch import app_scoped_folder, materialize
from claimloom.sources.warehouse import Warehouse

# The extracts are a warehouse snapshot at RUN_TIME, with the files loaded since RELEASE_START.
REPORTING_YEAR = 2026
RELEASE_START = datetime(2026, 6, 28, tzinfo=timezone.utc)
RUN_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()
HISTORY_START = date(2022, 1, 1)

# Roles for reading results with unmasked and masked provider names, respectively.
ENGINEER = "DATA_ENGINEER"
ANALYST = "analyst_restricted"


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    copy: Iterable[Extract] = (),
    attach: Iterable[Extract] = (),
) -> Warehouse:
    """Create a scratch warehouse, copying the extracts a job modifies and attaching the rest."""
    warehouse = Warehouse(spark, app_scoped_folder(spark, "warehouse").path)
    import_extracts(warehouse, data_dir, copy=copy, attach=attach)
    return warehouse


def restore_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Write the archived lines as CSV files in a new landing folder."""
    folder = app_scoped_folder(spark, "landing") / "files"
    write_deliveries(LANDING_LINES.read(spark, data_dir), folder.path)
    return LandingFolder(spark, folder.path)


def group_deliveries_by_arrival(
    spark: SparkSession, data_dir: str, *cutoffs: datetime
) -> DeliveryBatches:
    """Batch archived files by earliest arrival, numbering from 1; each cutoff starts a batch."""
    lines = LANDING_LINES.read(spark, data_dir)
    cutoff_flags = [
        (F.min("arrived_at") >= F.lit(cutoff)).cast("int") for cutoff in cutoffs
    ]
    file_groups = lines.groupBy("file_name").agg(
        sum(cutoff_flags, F.lit(1)).alias("group")
    )
    return DeliveryBatches.of_lines(
        lookup(lines, materialize(file_groups), ["file_name"]), F.col("group")
    )


def get_release_settings(warehouse: Warehouse) -> Settings:
    """Return the settings for processing the release in ``warehouse``."""
    return Settings(warehouse.root.path, RUN_DATE, REPORTING_YEAR)


def build_release_fact(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the fact and drug dimension from ``raw`` alone, without writing staging tables."""
    claims = staging.stage_claims(raw)
    drugs, providers = run_concurrently(
        raw.sparkSession,
        lambda: star.build_drug_dimension(claims),
        lambda: materialize(
            star.build_provider_records(staging.stage_prescribers(raw))
        ),
    )
    return star.build_claim_fact(claims, drugs, providers, REPORTING_YEAR), drugs
