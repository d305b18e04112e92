"""Cluster prescribers into segments with similar prescribing patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_where, to_cents, to_dollars
from claimloom.operators.joins import lookup
from claimloom.operators.spend import filter_paid_claims
from claimloom.operators.star import is_generic
from claimloom.sources.scratch import materialize

FEATURES = ("log_claims", "log_cost_per_claim", "brand_share", "days_per_claim")

# A smaller standard deviation is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_practice_profiles(fact: DataFrame, drugs: DataFrame) -> DataFrame:
    """Compute volume, cost per claim, brand share and days' supply features per NPI, over all years."""
    claims = filter_paid_claims(fact).select(
        "npi", "drug_key", "claim_count", "total_drug_cost", "total_day_supply"
    )
    total_claims = F.sum("claim_count")
    return (
        lookup(
            claims,
            drugs.select("drug_key", is_generic().alias("generic")),
            ["drug_key"],
        )
        .groupBy("npi")
        .agg(
            F.log(total_claims).alias("log_claims"),
            F.log(to_dollars(F.sum(to_cents("total_drug_cost"))) / total_claims).alias(
                "log_cost_per_claim"
            ),
            (sum_where(~F.col("generic"), "claim_count") / total_claims).alias(
                "brand_share"
            ),
            (F.sum("total_day_supply") / total_claims).alias("days_per_claim"),
        )
    )


def segment_prescribers(
    profiles: DataFrame, n_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``segment`` column by running k-means on the standardised features."""
    profiles = materialize(profiles)
    row_count, *moments = profiles.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if row_count == 0:
        return profiles.withColumn("segment", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # The block solver fails if there are fewer distinct points than segments.
    model = KMeans(k=n_segments, seed=seed, solver="row", predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
