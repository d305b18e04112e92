"""Queries that build the star schema, load a reporting year and cluster the fact table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.operators import profiling, reports, staging, star
from claimloom.operators.joins import lookup
from claimloom.plans import facts, jobs, providers, views
from claimloom.queries.release import (
    ENGINEER,
    REPORTING_YEAR,
    create_scratch_warehouse,
    build_release_fact,
    restore_landing_folder,
    get_release_settings,
)
from claimloom.sources.extracts import (
    CLAIM_HISTORY,
    DRUG_CATALOG,
    PROVIDER_VERSIONS,
    RAW_CLAIMS,
)
from claimloom.sources.layout import measure_scan
from claimloom.sources.scratch import materialize

# Filter values used to benchmark a layout, and the target limit on the fraction of rows scanned.
SLICE_STATE = "NY"
SLICE_SPECIALTY = "Internal Medicine"
TARGET_SCAN_FRACTION = 0.05


def provider_dim_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 provider dimension, which keeps no history.

    It suits reports that need only the current name, specialty and state. There is one row per
    staged record, so an NPI seen in two cities appears twice.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    with warehouse.transaction() as tx:
        providers.rebuild_flat(tx)
    return warehouse.read(tables.DIM_PROVIDER_FLAT, ENGINEER)


def drug_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drug dimension from the release, with surrogate keys starting at 1.

    The natural key is ``(drug_name, generic_name)``. A drug is generic if the two names match.
    """
    claims_df = staging.stage_claims(RAW_CLAIMS.read(spark, data_dir))
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as tx:
        tx.replace(tables.DIM_DRUG, star.build_drug_dimension(claims_df))
    return warehouse.read(tables.DIM_DRUG)


def drug_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the release's drugs and return the dimension, flagging inserted rows with ``is_new``.

    Existing surrogate keys never change, so historical fact rows remain valid.
    """
    claims_df = staging.stage_claims(RAW_CLAIMS.read(spark, data_dir))
    with create_scratch_warehouse(
        spark, data_dir, copy=[DRUG_CATALOG]
    ).transaction() as tx:
        existing_df = tx.read(tables.DIM_DRUG)
        inserted_df = facts.add_new_drugs(tx, claims_df)
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        inserted_df.withColumn("is_new", F.lit(True))
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the raw release and return the fact table with drug names.

    Both staging tables, both dimensions and the fact table are committed atomically. A claim
    appears once per staged prescriber record for its NPI, and is dropped if it lacks a drug name.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    snapshot = jobs.rebuild_star(spark, get_release_settings(warehouse)).snapshot()
    fact_df = snapshot.read(tables.FCT_CLAIMS)
    drug_names_df = snapshot.read(tables.DIM_DRUG).drop("is_generic")
    return lookup(fact_df, drug_names_df, ["drug_key"]).select(
        "npi", *drug_names_df.columns, *fact_df.drop("npi", "drug_key").columns
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the raw release and return the row count of each table.

    The counts show where a run dropped or duplicated rows.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[RAW_CLAIMS])
    snapshot = jobs.rebuild_star(spark, get_release_settings(warehouse)).snapshot()
    return profiling.count_table_rows(
        {
            table.name: snapshot.read(table)
            for table in tables.ALL_TABLES
            if snapshot.has(table)
        }
    )


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from the landing CSV files and return the top prescribers, unmasked.

    This is the initial load of a new warehouse: it loads, stages, models and validates the claims,
    binds the name mask and registers the views. The result is read through one of those views.
    """
    settings = get_release_settings(create_scratch_warehouse(spark, data_dir))
    jobs.build_warehouse(
        spark, settings, restore_landing_folder(spark, data_dir), ENGINEER
    )
    return spark.table(views.TOP_PRESCRIBERS.name)


def fact_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the release into the existing fact table and return totals by year and state.

    Both dimensions are updated first. Only the release's reporting year is overwritten, so the job
    is idempotent. The totals allow the new year to be compared with previous years.
    """
    warehouse = create_scratch_warehouse(
        spark,
        data_dir,
        copy=[CLAIM_HISTORY, PROVIDER_VERSIONS, DRUG_CATALOG],
        attach=[RAW_CLAIMS],
    )
    jobs.load_year(spark, get_release_settings(warehouse))
    return reports.state_year_totals(warehouse.read(tables.FCT_CLAIMS))


def fact_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table with clustering and return control totals from the written table.

    Reports filter by state and specialty, so clustering on those columns enables data skipping.
    The totals must match those from before the rewrite.
    """
    return reports.cluster_totals(
        _materialize_clustered_fact(CLAIM_HISTORY.read(spark, data_dir), data_dir)
    )


def clustered_slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for one state and specialty: all years before clustering, the new year after.

    This is the typical query the layout is optimized for. The input is the union of the claim
    history and the fact rows built from the raw release.
    """
    new_year_df, _ = build_release_fact(RAW_CLAIMS.read(spark, data_dir))
    fact_df = CLAIM_HISTORY.read(spark, data_dir).unionByName(materialize(new_year_df))
    all_years_totals_df = reports.slice_totals(fact_df, SLICE_STATE, SLICE_SPECIALTY)
    new_year_totals_df = reports.slice_totals(
        _materialize_clustered_fact(fact_df, data_dir),
        SLICE_STATE,
        SLICE_SPECIALTY,
        REPORTING_YEAR,
    )
    return all_years_totals_df.select(
        F.lit("all_years").alias("scope"), "*"
    ).unionByName(
        new_year_totals_df.withColumn("scope", F.lit(f"year_{REPORTING_YEAR}"))
    )


def clustered_scan_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraction of fact rows scanned for one state and specialty in each layout.

    The filter is executed and the file scan's output rows are counted. A layout meets the target
    if under 5 percent of the rows are read.
    """
    fact_df = CLAIM_HISTORY.read(spark, data_dir)
    condition = reports.slice_filter(SLICE_STATE, SLICE_SPECIALTY)
    metrics_by_layout = {
        "unclustered": measure_scan(fact_df, condition),
        "clustered": measure_scan(
            _materialize_clustered_fact(fact_df, data_dir), condition
        ),
    }
    measurements = [
        {
            "layout": layout,
            "state": SLICE_STATE,
            "specialty": SLICE_SPECIALTY,
            "table_rows": metrics.table_rows,
            "rows_read": metrics.rows_read,
            "rows_matched": metrics.rows_matched,
            "scan_fraction": metrics.fraction,
            "meets_target": metrics.fraction < TARGET_SCAN_FRACTION,
        }
        for layout, metrics in metrics_by_layout.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(measurements))


def _materialize_clustered_fact(fact_df: DataFrame, data_dir: str) -> DataFrame:
    warehouse = create_scratch_warehouse(fact_df.sparkSession, data_dir)
    with warehouse.transaction() as tx:
        facts.write_clustered_fact(tx, fact_df)
    return warehouse.read(tables.FCT_CLAIMS)
