"""Audits for rows and costs that are dropped or duplicated between pipeline layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_where, to_cents, to_dollars
from claimloom.functions.text import trim_to_null
from claimloom.operators import staging
from claimloom.operators.ingest import get_completed_loads
from claimloom.operators.joins import lookup
from claimloom.operators.ordering import max_row_by
from claimloom.operators.star import drop_null_drug_names

# Maps each possible outcome for a raw row to the layer that drops it.
_DROP_LAYER_BY_OUTCOME = {
    "null_npi": "staging",
    "null_brand": "staging",
    "blank_brand": "fact",
    "no_generic": "fact",
    "kept": None,
}


def build_loss_waterfall(raw: DataFrame) -> DataFrame:
    """Aggregate rows, claims and cost by outcome between the raw and fact tables."""
    outcome = (
        F.when(F.col("prscrbr_npi").isNull(), "null_npi")
        .when(F.col("brnd_name").isNull(), "null_brand")
        .when(trim_to_null("brnd_name").isNull(), "blank_brand")
        .when(trim_to_null("gnrc_name").isNull(), "no_generic")
        .otherwise("kept")
    )
    totals = raw.groupBy(outcome.alias("fate")).agg(
        F.count("*").alias("raw_rows"),
        F.sum(staging.CLAIMS.staged()).alias("total_claims"),
        F.sum(staging.COST.staged()).alias("total_cost"),
    )
    layers = F.map_from_arrays(
        F.lit(list(_DROP_LAYER_BY_OUTCOME)),
        F.lit(list(_DROP_LAYER_BY_OUTCOME.values())),
    )
    all_outcomes = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(layers).alias("fate", "lost_at")
    )
    return all_outcomes.join(totals, "fate", "left").fillna(0)


def reconcile_files(load_log: DataFrame, raw: DataFrame, since: datetime) -> DataFrame:
    """Reconcile each file's latest logged row count with its raw and staging row counts."""
    logged_counts = (
        get_completed_loads(load_log)
        .filter(F.col("loaded_at") >= F.lit(since))
        .groupBy("file_name")
        .agg(max_row_by(["loaded_at", "row_count"])["row_count"].alias("logged_rows"))
    )
    actual_counts = raw.groupBy("file_name").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(staging.is_stageable_claim()).alias("staged_rows"),
    )
    status = (
        F.when(F.col("logged_rows").isNull(), "unlogged")
        .when(F.col("logged_rows") == F.col("raw_rows"), "ok")
        .when(F.col("raw_rows") == 0, "missing")
        .otherwise("mismatch")
    )
    return (
        logged_counts.join(actual_counts, "file_name", "full")
        .fillna(0, ["raw_rows", "staged_rows"])
        .withColumn("verdict", status)
    )


def audit_provider_fanout(prescribers: DataFrame, claims: DataFrame) -> DataFrame:
    """Return NPIs staged more than once and the excess fact cost caused by the join fan-out."""

    def count_distinct_with_null(column: str) -> Column:
        return F.count_distinct(column) + F.bool_or(F.isnull(column)).cast("int")

    has_conflict = (F.count_distinct("state") > 1) | (F.count_distinct("specialty") > 1)
    duplicate_npis = (
        prescribers.groupBy("npi")
        .agg(
            F.count("*").alias("provider_rows"),
            F.count_distinct(F.struct("last_name", "first_name")).alias("names"),
            count_distinct_with_null("city").alias("cities"),
            count_distinct_with_null("state").alias("states"),
            count_distinct_with_null("specialty").alias("specialties"),
            has_conflict.alias("conflicting"),
        )
        .filter(F.col("provider_rows") > 1)
    )
    claim_totals = (
        drop_null_drug_names(claims)
        .groupBy("npi")
        .agg(
            F.count("*").alias("claim_rows"),
            F.sum("total_drug_cost").alias("staged_cost"),
        )
    )
    return (
        duplicate_npis.join(claim_totals, "npi", "left")
        .fillna(0, ["claim_rows", "staged_cost"])
        .withColumn("excess_cost", (F.col("provider_rows") - 1) * F.col("staged_cost"))
    )


def audit_fact_orphans(
    fact: DataFrame, dimension: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Count fact rows per year with an unknown drug or a missing or duplicate current provider."""
    known_drugs = drugs.select("drug_key", F.lit(True).alias("known_drug"))
    claims = fact.select(
        "reporting_year", "npi", "drug_key", to_cents("total_drug_cost").alias("cents")
    )
    npi_totals = (
        lookup(claims, known_drugs, ["drug_key"], "left")
        .groupBy("reporting_year", "npi", "known_drug")
        .agg(F.count("*").alias("rows"), F.sum("cents").alias("cents"))
    )
    current_counts = dimension.groupBy("npi").agg(
        F.count_if("is_current").alias("current_rows")
    )
    is_unknown_drug = F.col("known_drug").isNull()
    current_rows = F.col("current_rows")
    is_orphan = is_unknown_drug | (F.zeroifnull(current_rows) == 0)
    return (
        npi_totals.join(current_counts, "npi", "left")
        .groupBy("reporting_year")
        .agg(
            F.sum("rows").alias("fact_rows"),
            sum_where(is_unknown_drug, "rows").alias("unknown_drug_rows"),
            sum_where(current_rows.isNull(), "rows").alias("unknown_npi_rows"),
            sum_where(current_rows == 0, "rows").alias("no_current_rows"),
            sum_where(current_rows > 1, "rows").alias("many_current_rows"),
            to_dollars(sum_where(is_orphan, "cents")).alias("lost_cost"),
        )
    )


def audit_fact_duplicates(fact: DataFrame) -> DataFrame:
    """Count violations of the fact table's grain (one row per prescriber and drug) by year.

    ``copied_rows`` are exact duplicates, which inflate every report by ``copied_cost``.
    ``rival_rows`` share a prescriber and drug with another row but have conflicting values.
    """
    duplicate_count = F.col("count") - 1
    return (
        fact.groupBy(*fact.columns)
        .count()
        .groupBy("reporting_year")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.count_distinct("npi", "drug_key").alias("prescriber_drugs"),
            F.sum(duplicate_count).alias("copied_rows"),
            (F.count("*") - F.count_distinct("npi", "drug_key")).alias("rival_rows"),
            to_dollars(F.sum(duplicate_count * to_cents("total_drug_cost"))).alias(
                "copied_cost"
            ),
        )
    )


def diff_releases(
    claims: DataFrame, old_fact: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Count drugs added, kept and dropped per NPI between ``old_fact`` and the staged ``claims``.

    Each task pre-aggregates an NPI's drugs into sets before the shuffle, using integer IDs for
    known drugs and names only for unknown ones. Set size is bounded by the number of distinct
    drugs, regardless of how many claims an NPI has.
    """
    name_cols = staging.DRUG_NAME_COLUMNS
    # Assign one ID per name pair, which may have several keys. Only the catalog is windowed.
    name_window = Window.orderBy(*name_cols)
    catalog = drop_null_drug_names(drugs).withColumns(
        {
            "drug_no": F.rank().over(name_window),
            "row_no": F.row_number().over(name_window),
        }
    )
    ids_by_key = catalog.select("drug_key", "drug_no")
    is_first_for_name = F.col("row_no") == F.col("drug_no")
    ids_by_name = catalog.filter(is_first_for_name).select(*name_cols, "drug_no")
    old = lookup(old_fact.select("npi", "drug_key"), ids_by_key, ["drug_key"])
    new = lookup(
        drop_null_drug_names(claims).select("npi", *name_cols),
        ids_by_name,
        name_cols,
        "left",
    )
    drug_ids = F.collect_set("drug_no")
    unknown_drugs = F.collect_set(
        F.when(F.col("drug_no").isNull(), F.struct(*name_cols))
    )
    new_sets = new.groupBy("npi").agg(
        drug_ids.alias("now"), F.size(unknown_drugs).alias("unknown")
    )
    drug_sets = new_sets.join(
        old.groupBy("npi").agg(drug_ids.alias("before")), "npi", "full"
    )
    new_count = F.zeroifnull(F.array_size("now") + F.col("unknown"))
    old_count = F.zeroifnull(F.array_size("before"))
    common_count = F.zeroifnull(F.array_size(F.array_intersect("now", "before"))).cast(
        "bigint"
    )
    return drug_sets.select(
        "npi",
        F.when(old_count == 0, "joined")
        .when(new_count == 0, "left")
        .otherwise("stayed")
        .alias("presence"),
        (new_count - common_count).alias("drugs_added"),
        common_count.alias("drugs_kept"),
        (old_count - common_count).alias("drugs_dropped"),
    )
