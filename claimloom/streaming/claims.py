"""Streaming jobs for claim file ingestion and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.numbers import split_amount, sum_where
from claimloom.operators import scd2
from claimloom.operators.joins import lookup
from claimloom.operators.staging import stage_claims
from claimloom.operators.star import drop_null_drug_names, is_generic
from claimloom.plans import load
from claimloom.sources.landing import LandingFolder
from claimloom.sources.warehouse import Transaction, Warehouse
from claimloom.streaming.sink import create_transactional_writer
from claimloom.tables import DIM_PROVIDER, LIVE_TOTALS


def watch_folder(
    warehouse: Warehouse,
    landing: LandingFolder,
    then: load.PostLoadHook,
    max_files_per_batch: int = 1000,
) -> DataStreamWriter:
    """Ingest new files into the raw, rejects and load log tables, then call the ``then`` hook.

    The checkpoint tracks only streamed files, so files that a batch job has loaded for this release
    are looked up in the load log and skipped. Hidden files do not trigger a micro-batch, so they
    are logged at setup and with every batch.
    """

    def load_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        loaded_files_df = (
            load.get_loaded_files(tx).filter(~F.col("streamed")).select("file_name")
        )
        pending_df = lookup(
            landing.named(batch_df), loaded_files_df, ["file_name"], "left_anti"
        )
        load_result = load.load_lines(tx, pending_df, landing.file_format, batch_id)
        if not load_result.report.isEmpty():
            then(tx, load_result.rows)
        load.log_hidden_files(tx, landing)

    with warehouse.transaction() as tx:
        load.log_hidden_files(tx, landing)
    lines_df = landing.line_stream(max_files_per_batch)
    return create_transactional_writer(lines_df, warehouse, "file_load", load_batch)


def running_totals(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain running claim totals by the prescriber's current state and specialty.

    Each micro-batch is aggregated by NPI before the dimension join. A stream-static join could not
    pre-aggregate, and would cause skew by sending a large prescriber's rows to one task.
    """
    exact_cost, overflow_cost = split_amount("total_drug_cost")

    def append_totals(tx: Transaction, batch_df: DataFrame, _: int) -> None:
        npi_totals_df = (
            drop_null_drug_names(batch_df)
            .groupBy("npi")
            .agg(
                F.count("*").alias("fact_rows"),
                sum_where(~is_generic(), "claim_count").alias("brand_claims"),
                sum_where(is_generic(), "claim_count").alias("generic_claims"),
                F.sum(exact_cost).alias("exact_cost"),
                F.sum(overflow_cost).alias("vast_cost"),
            )
        )
        providers_df = scd2.get_current_versions(tx.read(DIM_PROVIDER)).select(
            "npi", "state", "specialty"
        )
        batch_totals_df = lookup(providers_df, npi_totals_df, ["npi"]).drop("npi")
        tx.append(LIVE_TOTALS, LIVE_TOTALS.resolve(batch_totals_df))

    claims_df = stage_claims(raw).select(
        "npi", "drug_name", "generic_name", "claim_count", "total_drug_cost"
    )
    return create_transactional_writer(
        claims_df, warehouse, LIVE_TOTALS.name, append_totals
    )


def with_total_cost(totals_df: DataFrame) -> DataFrame:
    """Combine the two cost columns of the stored running totals into ``total_cost``."""
    total_cost = F.col("exact_cost").cast("double") + F.col("vast_cost")
    return totals_df.withColumn("total_cost", total_cost).drop(
        "exact_cost", "vast_cost"
    )
