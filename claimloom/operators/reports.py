"""Standard reports on the star schema.

To avoid join skew, each report pre-aggregates the fact table by foreign key before joining a
dimension. A prescriber or drug with a large share of the claims then contributes only a few rows.

The reports that back the views also accept the fact table as a list of disjoint parts, oldest
first, and aggregate them incrementally. Spark computes identical aggregations once per statement,
so reports queried together reuse the work on the leading parts they have in common.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import (
    percentage,
    divide_and_round,
    sum_amounts,
    sum_where,
    to_cents,
    to_dollars,
)
from claimloom.operators.joins import lookup
from claimloom.operators.ordering import summed_per_key, filter_top_ranks
from claimloom.operators.star import is_generic

TOP_RANKS = 10

FactInput = DataFrame | list[DataFrame]


def top_prescribers_by_state(
    fact: FactInput,
    providers: DataFrame,
    max_rank: int = TOP_RANKS,
    *,
    by_npi: bool = False,
) -> DataFrame:
    """Return the top-ranked prescribers by spend in each state. Ties share a rank.

    A claim is counted once per ``providers`` row with its NPI, so pass only current versions.
    Prescribers with the same name, state and specialty are combined unless ``by_npi`` is set.
    """
    group_keys = ["state", *(["npi"] if by_npi else []), "provider_name", "specialty"]
    npi_spend_df = _sum_by_keys(
        fact, ["npi"], to_cents("total_drug_cost").alias("cents")
    )
    prescriber_spend_df = (
        lookup(
            providers.select("npi", "state", "provider_name", "specialty"),
            npi_spend_df,
            ["npi"],
        )
        .groupBy(*group_keys)
        .agg(F.sum("cents").alias("cents"))
    )
    return filter_top_ranks(
        prescriber_spend_df, ["state"], "cents", max_rank, "spend_rank"
    ).select(*group_keys, to_dollars(F.col("cents")).alias("total_spend"), "spend_rank")


def top_prescribers_page(top_prescribers: DataFrame, page_size: int = 20) -> DataFrame:
    """Return the first page of :func:`top_prescribers_by_state`, ordered by state and rank."""
    order = ("state", "spend_rank", "provider_name", "specialty")
    return _first_page(
        top_prescribers, [F.asc_nulls_last(name) for name in order], page_size
    )


def top_rank_tie_counts(
    top_prescribers: DataFrame, max_rank: int = TOP_RANKS
) -> DataFrame:
    """Count top prescribers per state and flag states where ties push it above ``max_rank``."""
    return top_prescribers.groupBy("state").agg(
        F.count("*").alias("prescriber_count"),
        (F.count("*") > max_rank).alias("over_limit"),
    )


def specialty_brand_ratios(fact: FactInput, drugs: DataFrame) -> DataFrame:
    """Compute brand claims, generic claims and the brand share for each specialty."""
    brand_claims = F.col("brand_claims")
    generic_claims = F.col("generic_claims")
    return (
        _sum_claims_by_keys(fact, ["specialty", "drug_key"])
        .join(drugs.select("drug_key", is_generic().alias("generic")), "drug_key")
        .groupBy("specialty")
        .agg(
            sum_where(~F.col("generic"), "claims").alias("brand_claims"),
            sum_where(F.col("generic"), "claims").alias("generic_claims"),
        )
        .withColumn(
            "brand_ratio",
            divide_and_round(brand_claims, brand_claims + generic_claims, 4),
        )
    )


def top_brand_specialties(
    ratios: DataFrame, page_size: int = 15, volume_threshold: int = 100
) -> DataFrame:
    """Return the specialties with the highest brand ratio, excluding those with low claim volume."""
    high_volume_df = ratios.filter(
        F.greatest("brand_claims", "generic_claims") > volume_threshold
    )
    order = [F.desc_nulls_last("brand_ratio"), F.asc_nulls_last("specialty")]
    return _first_page(high_volume_df, order, page_size)


def yoy_drug_volume(
    fact: FactInput, drugs: DataFrame, *, consecutive_only: bool = False
) -> DataFrame:
    """Compute yearly claims per drug name and the change from its previous year with claims.

    With ``consecutive_only``, the comparison is null for a year that follows a gap.
    """
    year_window = Window.partitionBy("drug_name").orderBy("reporting_year")
    previous_claims = F.lag("total_claims").over(year_window)
    if consecutive_only:
        is_consecutive = (
            F.lag("reporting_year").over(year_window) == F.col("reporting_year") - 1
        )
        previous_claims = F.when(is_consecutive, previous_claims)
    baseline = F.col("previous_year_claims")
    return (
        _sum_claims_by_keys(fact, ["drug_key", "reporting_year"])
        .join(drugs.select("drug_key", "drug_name"), "drug_key")
        .groupBy("drug_name", "reporting_year")
        .agg(F.sum("claims").alias("total_claims"))
        .withColumn("previous_year_claims", previous_claims)
        .withColumn(
            "yoy_pct_change", percentage(F.col("total_claims") - baseline, baseline)
        )
    )


def slice_filter(
    state: str, specialty: str, reporting_year: int | None = None
) -> Column:
    """Build a state and specialty predicate that allows data skipping on a clustered fact table."""
    condition = (F.col("state") == state) & (F.col("specialty") == specialty)
    if reporting_year is not None:
        condition &= F.col("reporting_year") == reporting_year
    return condition


def slice_totals(
    fact: DataFrame, state: str, specialty: str, reporting_year: int | None = None
) -> DataFrame:
    """Sum cost and claims for one state and specialty. The result is empty if no rows match."""
    return (
        fact.filter(slice_filter(state, specialty, reporting_year))
        .groupBy("state", "specialty")
        .agg(
            sum_amounts("total_drug_cost").alias("total_cost"),
            F.sum("claim_count").alias("total_claims"),
        )
    )


def cluster_totals(fact: DataFrame) -> DataFrame:
    """Compute control totals by state, specialty and year, which table rewrites must preserve."""
    return fact.groupBy("state", "specialty", "reporting_year").agg(
        F.count("*").alias("fact_rows"),
        F.sum("claim_count").alias("total_claims"),
        to_dollars(F.sum(to_cents("total_drug_cost"))).alias("total_cost"),
    )


def state_year_totals(fact: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct prescribers and drugs, claims and cost by year and state."""
    return fact.groupBy("reporting_year", "state").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("npi").alias("prescribers"),
        F.count_distinct("drug_key").alias("drugs"),
        F.sum("claim_count").alias("total_claims"),
        sum_amounts("total_drug_cost").alias("total_cost"),
    )


def compare_fact_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row counts and cost by state and specialty across two fact table snapshots."""
    combined_df = before_df.withColumn("moment", F.lit("before")).unionByName(
        after_df.withColumn("moment", F.lit("after"))
    )
    snapshot_filters = {
        snapshot: F.col("moment") == snapshot for snapshot in ("before", "after")
    }
    cents = to_cents("total_drug_cost")
    return combined_df.groupBy("state", "specialty").agg(
        *(
            F.count_if(condition).alias(f"rows_{name}")
            for name, condition in snapshot_filters.items()
        ),
        *(
            to_dollars(sum_where(condition, cents)).alias(f"cost_{name}")
            for name, condition in snapshot_filters.items()
        ),
    )


def _sum_by_keys(fact: FactInput, keys: Sequence[str], value: Column) -> DataFrame:
    """Sum ``value`` by ``keys`` across all parts of the fact table."""
    first_part, *remaining_parts = fact if isinstance(fact, list) else [fact]
    totals_df = summed_per_key(first_part.select(*keys, value), keys)
    for part in remaining_parts:
        totals_df = summed_per_key(
            totals_df.unionByName(part.select(*keys, value)), keys
        )
    return totals_df


def _sum_claims_by_keys(fact: FactInput, keys: Sequence[str]) -> DataFrame:
    """Sum claims by ``keys``, or for a list of parts, at a finer grain both claim reports share."""
    if isinstance(fact, list):
        keys = ["specialty", "drug_key", "reporting_year"]
    return _sum_by_keys(fact, keys, F.col("claim_count").alias("claims"))


def _first_page(df: DataFrame, order: Sequence[Column], page_size: int) -> DataFrame:
    """Return the first ``page_size`` rows with a ``row_no``. The window runs after the limit."""
    row_no = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(page_size).select(row_no.alias("row_no"), "*")
