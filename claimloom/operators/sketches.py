"""Approximate aggregations using mergeable sketches.

Each needs a single scan, and shuffle size does not grow with the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.ordering import group_by_hash

# 2**14 registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14

# A KLL sketch of this size has a rank error within 0.15 percent at 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of scan tasks whose frequent-items sketches are merged into one shard.
_TASKS_PER_SHARD = 256
_TOP_K = 1000
_MAX_ITEMS_TRACKED = 3000


def prescriber_reach(fact: DataFrame) -> DataFrame:
    """Estimate distinct prescribers per drug and year, plus an all-years rollup with a null year."""
    yearly_sketches_df = fact.groupBy("drug_key", "reporting_year").agg(
        F.hll_sketch_agg("npi", _HLL_PRECISION).alias("sketch")
    )
    merged_sketches_df = (
        yearly_sketches_df.withColumn(
            "reporting_year", F.explode(F.array("reporting_year", F.lit(None)))
        )
        .groupBy("drug_key", "reporting_year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    # An unmerged sketch's estimate depends on row order; the self-union makes it deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged_sketches_df.select(
        "drug_key", "reporting_year", estimate.alias("prescribers")
    )


def cost_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of cost per claim for each year and specialty."""
    cost_per_claim = F.col("total_drug_cost") / F.col("claim_count")
    group_keys = ["reporting_year", "specialty"]
    sketches_df = group_by_hash(fact.filter(F.col("claim_count") > 0), group_keys).agg(
        F.count("*").alias("fact_rows"),
        F.kll_sketch_agg_double(cost_per_claim, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in _QUANTILES.items()
    )
    return sketches_df.select(*group_keys, "fact_rows", *estimates)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find the values in each column estimated to account for at least ``min_share`` of the rows.

    Each shard's sketch has an error below 0.1 percent of its rows and omits only values with a
    frequency below 0.1 percent, so the total error is within 0.2 percent of all rows. The default
    threshold finds every value with a share of at least 1 percent and none below 0.5 percent.
    """
    top_k_aggs = (
        F.call_function(
            "approx_top_k", F.col(name), F.lit(_TOP_K), F.lit(_MAX_ITEMS_TRACKED)
        )
        .cast("array<struct<key_value: string, estimated_rows: bigint>>")
        .alias(name)
        for name in columns
    )
    shard_top_k_df = (
        df.withColumn("_shard", F.floor(F.spark_partition_id() / _TASKS_PER_SHARD))
        .groupBy("_shard")
        .agg(*top_k_aggs)
    )
    total_rows = df.agg(F.count("*")).scalar()
    return (
        shard_top_k_df.unpivot([], list(columns), "column_name", "frequent")
        .select("column_name", F.inline("frequent"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("estimated_rows").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= total_rows * min_share)
    )
