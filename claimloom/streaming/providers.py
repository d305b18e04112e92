"""Streaming jobs that apply prescriber updates as SCD Type 2 history or as upserts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.operators import scd2
from claimloom.operators.history import UPDATE_ORDER
from claimloom.operators.ordering import latest_per_key
from claimloom.operators.star import build_provider_records
from claimloom.plans import providers
from claimloom.sources.scratch import materialize, scratch_scope
from claimloom.sources.warehouse import Transaction, Warehouse
from claimloom.streaming.sink import (
    create_checkpointed_writer,
    create_transactional_writer,
)
from claimloom.tables import DIM_PROVIDER, LATE_UPDATES, PROVIDER_LATEST

log = logging.getLogger(__name__)

# Warehouse progress key for the last started batch ID and the last merged run date.
_PROGRESS_KEY = "provider_runs"


def merge_runs(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Merge the feed into the SCD Type 2 dimension, one transaction per ``run_date``.

    The feed should deliver complete runs in date order. Rows whose ``run_date`` is null or not
    after the last merged run are quarantined in ``late_provider_updates``. Each commit records
    its batch ID and run date, so a replayed batch resumes where it stopped.
    """

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, last_run_date = warehouse.snapshot().progress(_PROGRESS_KEY) or (
            None,
            str(date.min),
        )
        runs_df = materialize(
            latest_per_key(batch_df, ["npi", "run_date"], UPDATE_ORDER)
        )
        is_pending = F.coalesce(
            F.col("run_date") > F.lit(last_run_date).cast("date"), F.lit(False)
        )
        # Safe to collect: there is at most one row per calendar day.
        pending_by_date = dict(
            runs_df.select("run_date", is_pending).distinct().collect()
        )
        if last_batch_id != batch_id and not all(pending_by_date.values()):
            log.warning(
                "batch %d has updates for closed runs; see %s",
                batch_id,
                LATE_UPDATES.name,
            )
            with warehouse.transaction() as tx:
                tx.append(LATE_UPDATES, batch_df.filter(~is_pending))
                _record_merge_progress(tx, batch_id, last_run_date)
        for run_date in sorted(filter(pending_by_date.get, pending_by_date)):
            source_df = runs_df.filter(F.col("run_date") == F.lit(run_date))
            with warehouse.transaction() as tx:
                providers.merge_versions(
                    tx, source_df.drop("run_date", *UPDATE_ORDER), run_date
                )
                _record_merge_progress(tx, batch_id, str(run_date))

    records_df = build_provider_records(updates, ["run_date", *UPDATE_ORDER])
    return create_checkpointed_writer(
        records_df, warehouse, _PROGRESS_KEY
    ).foreachBatch(merge_batch)


def upsert_latest(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Upsert the latest record per NPI, seeding the table from the dimension's current rows.

    Each micro-batch appends one row per NPI. Rows keep their update ordering columns and reads
    resolve to the latest, so a stale update never overwrites a newer one.
    """
    with warehouse.transaction() as tx:
        if not tx.has(PROVIDER_LATEST):
            current_df = scd2.get_current_versions(tx.read_or_empty(DIM_PROVIDER))
            seed_df = latest_per_key(current_df, ["npi"], ["provider_key"])
            tx.replace(
                PROVIDER_LATEST,
                seed_df.withColumns(dict.fromkeys(UPDATE_ORDER, F.lit(None))),
            )

    def upsert(tx: Transaction, batch_df: DataFrame, _: int) -> None:
        tx.append(PROVIDER_LATEST, PROVIDER_LATEST.resolve(batch_df))

    records_df = build_provider_records(updates, UPDATE_ORDER)
    return create_transactional_writer(
        records_df, warehouse, PROVIDER_LATEST.name, upsert
    )


def _record_merge_progress(tx: Transaction, batch_id: int, last_run_date: str) -> None:
    tx.merge_appends()
    tx.record_progress(_PROGRESS_KEY, [batch_id, last_run_date])
