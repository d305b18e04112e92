"""Detect distribution drift between a new release and the stored claims.

Costs delivered in cents or a missing state pass row-level checks but shift a distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.quality import FAIL, PASS, WARN

# Conventional thresholds for the population stability index (PSI).
_WARN_FROM, _FAIL_FROM = 0.1, 0.25

# Additive smoothing for old and new bin counts, so an empty bin does not make the PSI infinite.
_SMOOTHING = 0.5


def compute_psi(old_claims: DataFrame, new_claims: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per claim feature, scanning each input once.

    The PSI is 0 for identical distributions. If either input is empty, it is null and the check
    fails.
    """
    bins = _build_feature_bins()
    binned_dfs = (
        claims.select(
            F.lit(is_new).alias("is_new"), *(b.alias(name) for name, b in bins.items())
        )
        for is_new, claims in ((False, old_claims), (True, new_claims))
    )
    bin_counts = (
        DataFrame.unionByName(*binned_dfs)
        .groupingSets([[name] for name in bins], *bins)
        .agg(
            F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in bins)).alias(
                "feature"
            ),
            F.count_if(~F.col("is_new")).alias("old"),
            F.count_if("is_new").alias("new"),
        )
    )
    old = F.col("old") + _SMOOTHING
    new = F.col("new") + _SMOOTHING
    # The totals cancel out of the log ratio of proportions, so they are not needed per bin.
    log_ratio = F.log(new / old)
    psi_expr = F.sum(new * log_ratio) / F.sum(new) - F.sum(old * log_ratio) / F.sum(old)
    psi = F.col("stability_index")
    return (
        bin_counts.groupBy("feature")
        .agg(
            F.count("*").alias("bins"),
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.when(F.least(F.sum("old"), F.sum("new")) > 0, F.round(psi_expr, 6)).alias(
                "stability_index"
            ),
        )
        .withColumn(
            "status",
            F.when(psi < _WARN_FROM, PASS).when(psi < _FAIL_FROM, WARN).otherwise(FAIL),
        )
    )


def _build_feature_bins() -> dict[str, Column]:
    """Build bin expressions: the value for categorical features, rounded log2 for numeric ones."""

    def log2_bin(value: Column | str) -> Column:
        return F.rint(F.log2(value))

    return {
        "state": F.col("state"),
        "specialty": F.col("specialty"),
        "claims": log2_bin("claim_count"),
        "cost_per_claim": log2_bin(F.try_divide("total_drug_cost", "claim_count")),
        "days_per_claim": log2_bin(F.try_divide("total_day_supply", "claim_count")),
    }
