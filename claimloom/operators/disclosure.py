"""Disclosure control: handle values suppressed for patient privacy and suppress small cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import (
    parse_count,
    divide_and_round,
    sum_where,
    to_cents,
    to_dollars,
)
from claimloom.functions.text import trim_to_null
from claimloom.operators.staging import (
    BENEFICIARIES,
    DRUG_NAME_COLUMNS,
    SUPPRESSION_MARKER,
    WITHHELD_MAX,
    WITHHELD_MIN,
    stage_claims,
)
from claimloom.sources.scratch import materialize

# Flags a cell that is suppressed only to prevent a small cell from being derived from totals.
SECONDARY_SUPPRESSION_FLAG = "#"

_MARGINS = ("state", "specialty")


def compute_suppression_bounds(raw: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on each drug's beneficiary total, given suppressed counts."""
    claims = stage_claims(raw, [BENEFICIARIES.is_withheld().alias("withheld")])
    suppressed_count = F.count_if("withheld")
    reported_total = F.sum("beneficiary_count")
    return claims.groupBy(*DRUG_NAME_COLUMNS).agg(
        F.count("*").alias("claim_rows"),
        suppressed_count.alias("withheld_rows"),
        reported_total.alias("reported_total"),
        (reported_total + WITHHELD_MIN * suppressed_count).alias("lower_bound"),
        (reported_total + WITHHELD_MAX * suppressed_count).alias("upper_bound"),
    )


def compute_senior_share(raw: DataFrame) -> DataFrame:
    """Compute each generic drug's share of claims for ages 65 and over from unsuppressed rows.

    A row is usable if it is not flagged and its senior claims lie between 0 and its total. Filling
    suppressed values with zero, as staging does with other counts, would understate the share.
    """
    disclosed_count = F.when(
        trim_to_null("ge65_sprsn_flag").isNull(), parse_count("ge65_tot_clms")
    )
    is_usable = F.col("senior").between(0, F.col("claim_count"))
    usable_claims = sum_where(is_usable, "claim_count")
    senior_claims = sum_where(is_usable, "senior")
    return (
        stage_claims(raw, [disclosed_count.alias("senior")])
        .groupBy("generic_name")
        .agg(
            F.count("*").alias("claim_rows"),
            F.count_if(is_usable).alias("usable_rows"),
            F.count_if(~is_usable).alias("inconsistent_rows"),
            usable_claims.alias("usable_claims"),
            senior_claims.alias("senior_claims"),
            divide_and_round(senior_claims, usable_claims, 4).alias("senior_share"),
        )
    )


def build_public_summary(
    fact: DataFrame, min_prescribers: int = WITHHELD_MAX + 1
) -> DataFrame:
    """Aggregate by year, state and specialty, suppressing cells that risk re-identification.

    A cell with too few prescribers is flagged '*' and its metrics are nulled. If it is the only
    suppressed cell for its state or specialty that year, it could be derived from the marginal
    total, so the next smallest cell in that group is also suppressed and flagged '#'. This repeats
    until no further cells need secondary suppression.
    """
    metrics = {
        "prescribers": F.count_distinct("npi"),
        "total_claims": F.sum("claim_count"),
        "total_cost": to_dollars(F.sum(to_cents("total_drug_cost"))),
    }
    cells = materialize(
        fact.groupBy("reporting_year", *_MARGINS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn(
            "withheld",
            F.when(F.col("prescribers") < min_prescribers, SUPPRESSION_MARKER),
        )
    )
    # Each iteration suppresses at least one more cell, so the loop terminates.
    while not _apply_secondary_suppression(cells).filter("added").isEmpty():
        cells = materialize(_apply_secondary_suppression(cells))
    masked_cols = (
        F.when(F.col("withheld").isNull(), F.col(name)).alias(name) for name in metrics
    )
    return cells.select("reporting_year", *_MARGINS, "withheld", *masked_cols)


def _apply_secondary_suppression(cells: DataFrame) -> DataFrame:
    """Run one pass by state, then by specialty; ``added`` flags the newly suppressed cells."""
    cells = cells.withColumn("added", F.lit(False))
    for margin in _MARGINS:
        # A window has one row per cell. Row 2 is unsuppressed only if at most one is suppressed.
        margin_window = Window.partitionBy("reporting_year", margin)
        ordered_window = margin_window.orderBy(
            F.col("withheld").isNull(), "prescribers", *_MARGINS
        )
        is_first_unsuppressed = (
            F.col("withheld").isNull()
            & F.lag("withheld").over(ordered_window).isNotNull()
        )
        should_suppress = is_first_unsuppressed & (
            F.row_number().over(ordered_window) == 2
        )
        flag = F.when(should_suppress, SECONDARY_SUPPRESSION_FLAG).otherwise(
            F.col("withheld")
        )
        cells = cells.withColumns(
            {"withheld": flag, "added": F.col("added") | should_suppress}
        )
    return cells
