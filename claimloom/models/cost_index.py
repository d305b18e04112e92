"""Prescriber cost index, adjusted for drug mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup
from claimloom.operators.spend import filter_paid_claims
from claimloom.sources.scratch import materialize


def fit_cost_index(fact: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit ``cost = claims * drug price * prescriber index`` by alternating updates of the factors.

    Claims are aggregated per prescriber and drug and cached partitioned by prescriber, so even
    the largest prescriber has only one row per drug. As long as the price table can be broadcast,
    each iteration shuffles only partial sums per drug.
    """
    if iterations < 1:
        raise ValueError("at least one pass is needed")
    npi_window = Window.partitionBy("npi")
    expected_cost = F.sum(F.col("claims") * F.col("price"))
    prescriber_drugs = (
        filter_paid_claims(fact)
        .groupBy("npi", "drug_key")
        .agg(
            F.sum("claim_count").alias("claims"), F.sum("total_drug_cost").alias("cost")
        )
        .withColumn("total_cost", F.sum("cost").over(npi_window))
        .persist()
    )
    try:
        with_index = prescriber_drugs.withColumn("index", F.lit(1.0))
        for _ in range(iterations):
            prices = with_index.groupBy("drug_key").agg(
                (F.sum("cost") / F.sum(F.col("claims") * F.col("index"))).alias("price")
            )
            with_prices = lookup(prescriber_drugs, materialize(prices), ["drug_key"])
            with_index = with_prices.withColumn(
                "index", F.col("total_cost") / expected_cost.over(npi_window)
            )
        return materialize(
            with_prices.groupBy("npi")
            .agg(
                F.sum("cost").alias("total_cost"), expected_cost.alias("expected_cost")
            )
            .withColumn("cost_index", F.col("total_cost") / F.col("expected_cost"))
        )
    finally:
        prescriber_drugs.unpersist()
