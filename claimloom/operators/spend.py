"""Multi-year drug spend analyses over the claim fact table. Spend is summed in integer cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_where, to_cents, to_dollars, integer_divide
from claimloom.operators.joins import lookup
from claimloom.operators.ordering import (
    integer_block,
    latest_per_key,
    compute_lower_medians,
    filter_top_ranks,
    with_preceding_aggregates,
)
from claimloom.operators.reports import TOP_RANKS
from claimloom.operators.star import drop_null_drug_names, is_generic
from claimloom.sources.scratch import materialize


def filter_paid_claims(fact: DataFrame) -> DataFrame:
    """Keep rows with a positive claim count and cost, excluding refunds and suppressed measures."""
    return fact.filter((F.col("claim_count") > 0) & (F.col("total_drug_cost") > 0))


def rollup(fact: DataFrame) -> DataFrame:
    """Compute yearly totals by state and specialty, including all subtotals.

    ``grain`` identifies the aggregation level. The fact table is pre-aggregated by year, state,
    specialty and prescriber so that fewer rows are expanded into the four grouping sets.
    """
    year = "reporting_year"
    by_state = F.grouping("state") == 0
    by_specialty = F.grouping("specialty") == 0
    grain = (
        F.when(by_state & by_specialty, "state_specialty")
        .when(by_state, "state")
        .when(by_specialty, "specialty")
        .otherwise("year")
    )
    group_cols = [year, "state", "specialty"]
    return (
        fact.groupBy(*group_cols, "npi")
        .agg(
            F.count("*").alias("rows"),
            F.sum("claim_count").alias("claims"),
            _sum_cost_cents(),
        )
        .groupingSets(
            [group_cols, [year, "state"], [year, "specialty"], [year]], *group_cols
        )
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("fact_rows"),
            F.count_distinct("npi").alias("prescribers"),
            F.sum("claims").alias("total_claims"),
            to_dollars(F.sum("cents")).alias("total_cost"),
        )
    )


def top_substances(
    fact: DataFrame, drugs: DataFrame, max_rank: int = TOP_RANKS
) -> DataFrame:
    """Return the top substances by spend per year and specialty, with their share of spend."""
    group_cols = ["reporting_year", "specialty"]
    substances = drugs.filter(F.col("generic_name").isNotNull()).select(
        "drug_key", "generic_name"
    )
    # Each window partition has at most one row per substance in the drug dimension.
    spend = (
        fact.groupBy(*group_cols, "drug_key")
        .agg(_sum_cost_cents())
        .join(substances, "drug_key")
        .groupBy(*group_cols, "generic_name")
        .agg(F.sum("cents").alias("cents"))
        .withColumn("cell_cents", F.sum("cents").over(Window.partitionBy(*group_cols)))
    )
    return filter_top_ranks(spend, group_cols, "cents", max_rank, "spend_rank").select(
        *group_cols,
        "generic_name",
        to_dollars(F.col("cents")).alias("total_spend"),
        F.try_divide("cents", "cell_cents").alias("spend_share"),
        "spend_rank",
    )


def rank_movement(fact: DataFrame, max_rank: int = TOP_RANKS) -> DataFrame:
    """Return the top prescribers per year and state, with their uncapped prior-year rank."""
    group_cols = ["reporting_year", "state"]
    spend = materialize(fact.groupBy(*group_cols, "npi").agg(_sum_cost_cents()))

    # An amount's dense rank is the number of distinct amounts greater than or equal to it.
    negated_cents = -F.col("cents")
    prior_year_ranks = with_preceding_aggregates(
        spend.select(*group_cols, "cents").distinct(),
        group_cols,
        [negated_cents],
        integer_block(negated_cents),
        sums={"above": F.lit(1)},
    ).select(
        (F.col("reporting_year") + 1).alias("reporting_year"),
        "state",
        F.col("cents").alias("previous_cents"),
        (F.col("above") + 1).cast("int").alias("previous_rank"),
    )
    prior_year_window = (
        Window.partitionBy("state", "npi")
        .orderBy("reporting_year")
        .rangeBetween(-1, -1)
    )
    yoy_spend = spend.withColumn(
        "previous_cents", F.max("cents").over(prior_year_window)
    )
    top_prescribers = materialize(
        filter_top_ranks(yoy_spend, group_cols, "cents", max_rank, "spend_rank")
    )
    return lookup(
        top_prescribers,
        prior_year_ranks,
        [*group_cols, "previous_cents"],
        "left",
        null_safe=True,
    ).select(
        *group_cols,
        "npi",
        to_dollars(F.col("cents")).alias("total_spend"),
        "spend_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("spend_rank")).alias("places_gained"),
    )


def yoy_state_drug_spend(fact: DataFrame) -> DataFrame:
    """Compute year-over-year spend per state and drug, including launches and withdrawals."""
    current_cents = F.zeroifnull("cents")
    previous_cents = F.zeroifnull("previous_cents")
    return _drug_totals_with_prior_year(fact).select(
        "state",
        "drug_key",
        "reporting_year",
        to_dollars(current_cents).alias("total_spend"),
        to_dollars(previous_cents).alias("previous_spend"),
        "presence",
        F.try_divide((current_cents - previous_cents) * 100.0, previous_cents).alias(
            "pct_change"
        ),
    )


def change_breakdown(fact: DataFrame) -> DataFrame:
    """Decompose each state's yearly spend change into launch, withdrawal, volume and price effects.

    For a drug present in both years, the volume effect is its change in claims at the prior-year
    cost per claim, and the price effect is the residual. The four effects sum to the total change.
    """
    current_cents = F.col("cents")
    previous_cents = F.col("previous_cents")
    previous_claims = F.col("previous_claims")
    volume_cents = (
        previous_cents / previous_claims * (F.col("claims") - previous_claims)
    )
    volume_effect = to_dollars(sum_where(previous_claims > 0, volume_cents))
    presence = F.col("presence")
    return (
        _drug_totals_with_prior_year(fact)
        .groupBy("reporting_year", "state")
        .agg(
            to_dollars(F.zeroifnull(F.sum(previous_cents))).alias("previous_spend"),
            to_dollars(F.zeroifnull(F.sum(current_cents))).alias("total_spend"),
            to_dollars(sum_where(presence == "started", current_cents)).alias(
                "launch_effect"
            ),
            to_dollars(sum_where(presence == "stopped", -previous_cents)).alias(
                "withdrawal_effect"
            ),
            volume_effect.alias("volume_effect"),
            (
                to_dollars(F.zeroifnull(F.sum(current_cents - previous_cents)))
                - volume_effect
            ).alias("price_effect"),
        )
    )


def _drug_totals_with_prior_year(fact: DataFrame) -> DataFrame:
    """Return current and prior-year cents and claims per state, drug and year (null if absent).

    A year is included only if both it and the prior year are in the fact table.
    """
    year = F.col("reporting_year")
    measures = ("cents", "claims")
    # Safe to collect: one value per reporting year.
    years = {value for (value,) in fact.select(year).distinct().collect()}
    comparable_years = sorted(value for value in years if value - 1 in years)
    presence = (
        F.when(F.col("previous_cents").isNull(), "started")
        .when(F.col("cents").isNull(), "stopped")
        .otherwise("continued")
    )
    # Explode each yearly total into its own year and the next to avoid a self-join.
    return (
        fact.groupBy("state", "drug_key", year)
        .agg(_sum_cost_cents(), F.sum("claim_count").alias("claims"))
        .withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("reporting_year", year + F.col("shift"))
        .filter(year.isin(comparable_years))
        .groupBy("state", "drug_key", year)
        .agg(
            *(
                F.sum(F.when(F.col("shift") == shift, F.col(name))).alias(prefix + name)
                for shift, prefix in enumerate(("", "previous_"))
                for name in measures
            )
        )
        .withColumn("presence", presence)
    )


def concentration(fact: DataFrame) -> DataFrame:
    """Measure spend concentration per year and state among prescribers with positive net spend.

    ``prescribers_for_half`` is the fewest prescribers who account for half of the spend. ``gini``
    is 0 for equal spend and approaches 1 if one prescriber accounts for all of it. Both are exact.
    """
    group_cols = ["reporting_year", "state"]
    cents, count, cents_below, total_cents = map(
        F.col, ("cents", "count", "cents_below", "total_cents")
    )
    histogram = materialize(
        fact.groupBy(*group_cols, "npi")
        .agg(_sum_cost_cents())
        .filter(cents > 0)
        .groupBy(*group_cols, cents)
        .count()
    )
    cumulative_spend = with_preceding_aggregates(
        histogram,
        group_cols,
        [cents],
        integer_block(cents),
        sums={"cents_below": count * cents},
        totals={"total_cents": count * cents},
    )
    # Number of prescribers at this amount that fit within the lower half of cumulative spend.
    lower_half_capacity = integer_divide(
        integer_divide(total_cents, 2) - cents_below, cents
    )
    lorenz_area = F.sum(
        count * ((2 * cents_below + count * cents) / total_cents)
    ) / F.sum(count)
    return cumulative_spend.groupBy(*group_cols).agg(
        F.sum(count).alias("prescribers"),
        to_dollars(F.max(total_cents)).alias("total_spend"),
        F.sum(count - F.least(F.greatest(lower_half_capacity, F.lit(0)), count)).alias(
            "prescribers_for_half"
        ),
        (1 - lorenz_area).alias("gini"),
    )


def generic_savings(fact: DataFrame, drugs: DataFrame) -> DataFrame:
    """Estimate savings per year and specialty by pricing brand supply at the generic daily cost."""
    drug_types = drop_null_drug_names(drugs).select(
        "drug_key", "generic_name", is_generic().alias("generic")
    )
    measures = ("rows", "cents", "days")
    supply = (
        fact.filter((F.col("total_drug_cost") > 0) & (F.col("total_day_supply") > 0))
        .groupBy("reporting_year", "specialty", "drug_key")
        .agg(
            F.count("*").alias("rows"),
            _sum_cost_cents(),
            F.sum("total_day_supply").alias("days"),
        )
        .join(drug_types, "drug_key")
        .groupBy("reporting_year", "generic_name", "specialty", "generic")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    # Each window partition has at most two rows per specialty.
    substance_window = Window.partitionBy("reporting_year", "generic_name")
    generic_cents, generic_days = (
        F.sum(F.when(F.col("generic"), F.col(name))).over(substance_window)
        for name in ("cents", "days")
    )
    return (
        supply.withColumn("day_price", to_dollars(generic_cents) / generic_days)
        .filter(~F.col("generic") & F.col("day_price").isNotNull())
        .groupBy("reporting_year", "specialty")
        .agg(
            F.sum("rows").alias("brand_rows"),
            to_dollars(F.sum("cents")).alias("brand_cost"),
            F.sum(F.col("days") * F.col("day_price")).alias("generic_cost"),
        )
        .withColumn("savings", F.col("brand_cost") - F.col("generic_cost"))
    )


def cost_outliers(fact: DataFrame, factor: int = 5, min_peers: int = 10) -> DataFrame:
    """Find prescribers whose cost per claim exceeds ``factor`` times the drug's yearly median."""
    group_cols = ["reporting_year", "drug_key"]
    cents_per_claim = integer_divide(
        F.sum(to_cents("total_drug_cost")), F.sum("claim_count")
    )
    prices = materialize(
        filter_paid_claims(fact)
        .groupBy(*group_cols, "npi")
        .agg(cents_per_claim.alias("cents_per_claim"))
    )
    medians = materialize(
        compute_lower_medians(prices, group_cols, "cents_per_claim")
        .filter(F.col("size") >= min_peers)
        .select(
            *group_cols,
            F.col("median").alias("median_cents"),
            F.col("size").alias("peers"),
        )
    )
    return lookup(prices, medians, group_cols).filter(
        F.col("cents_per_claim") > factor * F.col("median_cents")
    )


def restatement(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Show how spend moves between states when restated to each prescriber's latest current row."""
    current_states = latest_per_key(
        providers.select("npi", "provider_key", F.col("state").alias("state_now")),
        ["npi"],
        ["provider_key"],
    )
    return (
        fact.groupBy("reporting_year", F.col("state").alias("state_then"), "npi")
        .agg(_sum_cost_cents())
        .join(current_states, "npi")
        .groupBy("reporting_year", "state_then", "state_now")
        .agg(
            (~F.col("state_then").eqNullSafe(F.col("state_now"))).alias("moved"),
            F.count("*").alias("prescribers"),
            to_dollars(F.sum("cents")).alias("total_spend"),
        )
    )


def _sum_cost_cents() -> Column:
    return F.sum(to_cents("total_drug_cost")).alias("cents")
