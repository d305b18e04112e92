"""Ongoing warehouse operations: incremental loads, new releases, corrections and retractions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.functions.masking import NAME_MASK
from claimloom.functions.numbers import sum_amounts
from claimloom.operators import audits, reports
from claimloom.operators.joins import lookup
from claimloom.plans import jobs, load, stage, views
from claimloom.queries.release import (
    ANALYST,
    ENGINEER,
    RELEASE_START,
    RUN_TIME,
    group_deliveries_by_arrival,
    create_scratch_warehouse,
    get_release_settings,
)
from claimloom.session import clone_session, run_concurrently
from claimloom.sources.extracts import (
    CLAIM_HISTORY,
    DQ_LOG,
    DRUG_CATALOG,
    LOAD_LOG,
    PROVIDER_UPDATES,
    PROVIDER_VERSIONS,
    RAW_CLAIMS,
)
from claimloom.sources.landing import LandingFolder
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.claims import watch_folder

# Landing files arrive in three deliveries. These are the start times of the second and third.
SECOND_DELIVERY_START = datetime(2026, 6, 25, tzinfo=timezone.utc)
LAST_DELIVERY_START = datetime(2026, 6, 28, tzinfo=timezone.utc)

CORRECTION_DATE = date(2027, 1, 1)
NEXT_RUN_DATE = date(2027, 7, 1)

_STAR_EXTRACTS = (CLAIM_HISTORY, PROVIDER_VERSIONS, DRUG_CATALOG)

# Maps each summary name to (role, view, group-by column, column to sum).
_VIEW_SUMMARY_SPECS = {
    "top_prescribers_by_state": (
        ENGINEER,
        views.TOP_PRESCRIBERS,
        "state",
        "total_spend",
    ),
    "masked_top_prescribers": (ANALYST, views.TOP_PRESCRIBERS, "state", "total_spend"),
    "specialty_brand_ratios": (
        ENGINEER,
        views.BRAND_RATIOS,
        "specialty",
        "brand_claims",
    ),
    "yoy_drug_volume": (ENGINEER, views.YOY_DRUG_VOLUME, "drug_name", "total_claims"),
    "dq_scorecard": (ENGINEER, views.SCORECARD, "check_name", "records_checked"),
}


def checks_after_every_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard after each of three deliveries: one bulk load and two streaming loads.

    Each load rebuilds the star schema and logs the three quality checks in the same commit, so the
    scorecard never lags behind the raw table. ``log_rows`` is the quality log's row count after
    that load.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    deliveries = group_deliveries_by_arrival(
        spark, data_dir, SECOND_DELIVERY_START, LAST_DELIVERY_START
    )
    landing = LandingFolder(spark, deliveries.folder.path)
    rebuild_hook = jobs.get_post_load_hook("rebuild", get_release_settings(warehouse))
    views.publish_views(warehouse, [views.SCORECARD])

    def add_load_metadata(scorecard: DataFrame, load_no: int) -> DataFrame:
        log_row_count = (
            warehouse.snapshot()
            .read_or_empty(tables.DQ_RESULTS)
            .agg(F.count("*"))
            .scalar()
        )
        results = scorecard.drop("checked_at")
        return results.select(
            F.lit(load_no).alias("load_no"), "*", log_row_count.alias("log_rows")
        )

    scorecards = [
        add_load_metadata(warehouse.snapshot().read_or_empty(tables.DQ_RESULTS), 0)
    ]
    for load_no in filter(deliveries.arrive, (1, 2, 3)):
        if load_no == 1:
            load.load_new_files(warehouse, landing, rebuild_hook)
        else:
            watch_folder(warehouse, landing, rebuild_hook).start().awaitTermination()
        scorecards.append(add_load_metadata(spark.table(views.SCORECARD.name), load_no))
    return reduce(DataFrame.unionByName, scorecards)


def release_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current and next releases into the fact table and return yearly volume per drug.

    The landing files serve as the next release, which overwrites the raw table. Its last delivery
    arrives late and is appended. A file is loaded even if an earlier release used the same name.
    """
    warehouse, deliveries = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(
            spark, data_dir, copy=_STAR_EXTRACTS, attach=[RAW_CLAIMS, LOAD_LOG]
        ),
        lambda: group_deliveries_by_arrival(spark, data_dir, LAST_DELIVERY_START),
    )
    current_settings = get_release_settings(warehouse)
    jobs.load_year(spark, current_settings)

    landing = LandingFolder(spark, deliveries.folder.path)
    deliveries.arrive(1)
    with warehouse.transaction() as tx:
        load.reload_folder(tx, landing)
    deliveries.arrive(2)
    load.load_new_files(warehouse, landing)
    next_settings = replace(
        current_settings, run_date=NEXT_RUN_DATE, reporting_year=NEXT_RUN_DATE.year
    )
    return views.register_and_read_view(
        jobs.load_year(spark, next_settings), views.YOY_DRUG_VOLUME
    )


def live_views_across_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the same registered views before and after a yearly load.

    The engineer and restricted analyst roles use separate sessions. Both see the new year without
    a manual refresh, and provider names remain masked for the analyst.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=_STAR_EXTRACTS, attach=[RAW_CLAIMS, DQ_LOG]
    )
    sessions_by_role = {ENGINEER: spark, ANALYST: clone_session(spark)}
    for role, session in sessions_by_role.items():
        session_warehouse = Warehouse(session, warehouse.root.path)
        views.publish_views(
            session_warehouse, views.ALL_VIEWS, role, read_together=True
        )
    before = [
        _summarise_view(sessions_by_role, "before", name)
        for name in _VIEW_SUMMARY_SPECS
    ]
    jobs.load_year(spark, replace(get_release_settings(warehouse), checked_at=RUN_TIME))
    after = [
        _summarise_view(sessions_by_role, "after", name) for name in _VIEW_SUMMARY_SPECS
    ]
    return reduce(DataFrame.unionByName, before + after)


def staging_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update feed to staging, run the SCD2 merge and return the provider dimension.

    The raw table is unchanged. The merge reads the existing staging table, since rebuilding it
    would undo the corrections. ``corrected_rows`` counts the changed staging records per NPI.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=[PROVIDER_VERSIONS], attach=[RAW_CLAIMS]
    )
    with warehouse.transaction() as tx:
        stage.rebuild_prescribers(tx)
    with warehouse.transaction() as tx:
        correction_counts = stage.correct_from_updates(
            tx, PROVIDER_UPDATES.read(spark, data_dir)
        )
    jobs.merge_staged(
        spark, replace(get_release_settings(warehouse), run_date=CORRECTION_DATE)
    )
    dimension = warehouse.read(tables.DIM_PROVIDER, ENGINEER)
    return lookup(dimension, correction_counts, ["npi"], "left").select(
        *dimension.columns, F.zeroifnull("corrected_rows").alias("corrected_rows")
    )


def delivery_backout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fact totals by state and specialty before and after retracting unlogged files.

    The retraction updates the raw, staging, provider and fact tables in a single commit. It is
    logged, so a valid file with the same name can be loaded later.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS, LOAD_LOG])
    settings = get_release_settings(warehouse)
    before = jobs.rebuild_star(spark, settings).snapshot()
    reconciliation_df = audits.reconcile_files(
        before.read(tables.LOAD_LOG), before.read(tables.RAW_CLAIMS), RELEASE_START
    )
    unlogged_df = reconciliation_df.filter(F.col("verdict") == "unlogged")
    after = jobs.retract_files(spark, settings, unlogged_df, reseed=True).snapshot()
    return reports.compare_fact_totals(
        before.read(tables.FCT_CLAIMS), after.read(tables.FCT_CLAIMS)
    )


def _summarise_view(
    sessions_by_role: dict[str, SparkSession], snapshot_label: str, name: str
) -> DataFrame:
    """Read a view as its role and return the row count, total and masked row count per group."""
    role, view, group_column, amount_column = _VIEW_SUMMARY_SPECS[name]
    view_df = sessions_by_role[role].table(view.name)
    has_provider_name = "provider_name" in view_df.columns
    is_masked = (
        F.col("provider_name") == NAME_MASK.label if has_provider_name else F.lit(False)
    )
    totals = view_df.groupBy(F.col(group_column).alias("subject")).agg(
        F.count("*").alias("view_rows"),
        sum_amounts(amount_column).alias("amount"),
        F.count_if(is_masked).alias("masked_rows"),
    )
    return totals.select(
        F.lit(snapshot_label).alias("moment"), F.lit(name).alias("view_name"), "*"
    )
