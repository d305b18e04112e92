"""Impute the beneficiary counts that are suppressed in a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.models.folds import TRAIN, assign_fold
from claimloom.operators.joins import lookup
from claimloom.operators.staging import (
    BENEFICIARIES,
    WITHHELD_MAX,
    WITHHELD_MIN,
    stage_claims,
)
from claimloom.sources.scratch import materialize

_SUPPRESSED = "withheld"

# Prior weight, in claims, used to smooth each generic name's rate towards the overall rate.
_PRIOR_CLAIMS = 20


def estimate_beneficiaries(raw: DataFrame) -> DataFrame:
    """Return reported and estimated beneficiary counts per generic name and fold.

    A row's estimate is its claim count times its generic name's beneficiaries per claim in the
    train fold: nearly 1 for a one-off antibiotic, about 1/12 for a monthly refill. Estimates for
    suppressed rows are clamped to the range implied by suppression.
    """
    fold = F.when(F.col("withheld"), _SUPPRESSED).otherwise(assign_fold(F.col("npi")))
    # Rows with the same generic name, fold and claim count share an estimate, so one scan suffices.
    aggregated = materialize(
        stage_claims(raw, [BENEFICIARIES.is_withheld().alias("withheld")])
        .groupBy("generic_name", fold.alias("fold"), "claim_count")
        .agg(
            F.count_if(F.col("withheld") | (F.col("beneficiary_count") > 0)).alias(
                "rows"
            ),
            F.sum(F.greatest("beneficiary_count", F.lit(0))).alias("reported"),
        )
    ).filter((F.col("claim_count") > 0) & (F.col("rows") > 0))
    claims = F.sum(F.col("claim_count") * F.col("rows"))
    reported = F.sum("reported")

    train = aggregated.filter(F.col("fold") == TRAIN)
    # Without training data, fall back to one beneficiary per claim.
    overall_rate = train.agg(reported / claims).first()[0] or 1.0
    rates = train.groupBy("generic_name").agg(
        ((reported + _PRIOR_CLAIMS * overall_rate) / (claims + _PRIOR_CLAIMS)).alias(
            "rate"
        )
    )

    expected = F.col("claim_count") * F.coalesce("rate", F.lit(overall_rate))
    clamped = F.least(F.greatest(expected, F.lit(WITHHELD_MIN)), F.lit(WITHHELD_MAX))
    estimate = F.when(F.col("fold") == _SUPPRESSED, clamped).otherwise(expected)
    return (
        lookup(aggregated, rates, ["generic_name"], "left", null_safe=True)
        .groupBy("generic_name", "fold")
        .agg(
            F.sum("rows").alias("claim_rows"),
            claims.alias("total_claims"),
            reported.alias("reported_total"),
            F.sum(estimate * F.col("rows")).alias("estimated_total"),
        )
    )
