"""Deterministic sampling of prescribers for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import to_cents, to_dollars
from claimloom.operators.ordering import with_preceding_aggregates
from claimloom.sources.scratch import materialize

# The top 10 bits of the hash split each state into 1,024 evenly distributed buckets.
_HASH_BUCKET_SHIFT = 64 - 10


def sample_prescribers(
    fact: DataFrame, one_in_n: int = 20, seed: int = 42
) -> DataFrame:
    """Take a stratified sample of exactly ``1 / one_in_n`` of each state's prescribers, rounded up.

    The prescribers with the lowest seeded hashes in each state are selected, so the sample is
    independent of row order and partitioning.
    """
    prescribers_df = materialize(
        fact.groupBy("state", "npi").agg(
            F.count("*").alias("fact_rows"),
            to_dollars(F.sum(to_cents("total_drug_cost"))).alias("total_cost"),
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), "state", "npi")
    ranked_df = with_preceding_aggregates(
        prescribers_df,
        ["state"],
        [sample_hash, "npi"],
        F.shiftright(sample_hash, _HASH_BUCKET_SHIFT),
        sums={"lower_lots": F.lit(1)},
        totals={"state_units": F.lit(1)},
    )
    return ranked_df.filter(
        F.col("lower_lots") * one_in_n < F.col("state_units")
    ).select("state", "npi", "state_units", "fact_rows", "total_cost")
