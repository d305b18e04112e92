"""Maintain the provider dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.masking import NAME_MASK, MaskingPolicy
from claimloom.operators import history, scd2
from claimloom.operators.staging import stage_prescribers
from claimloom.operators.star import build_provider_records
from claimloom.sources.warehouse import Transaction
from claimloom.tables import (
    ALL_TABLES,
    DIM_PROVIDER,
    DIM_PROVIDER_COMPACT,
    DIM_PROVIDER_FLAT,
    FCT_CLAIMS,
    RAW_CLAIMS,
    RETIRED_KEYS,
    STG_PRESCRIBERS,
)


def read_staged_providers(tx: Transaction) -> DataFrame:
    """Read the staged prescribers and map them to the provider dimension's columns."""
    return build_provider_records(tx.read(STG_PRESCRIBERS))


def seed(tx: Transaction, run_date: date) -> None:
    """Overwrite the dimension, including history, with one current version per staged record."""
    tx.replace(
        DIM_PROVIDER, scd2.create_current_versions(read_staged_providers(tx), run_date)
    )


def expire_changed(
    tx: Transaction,
    source: DataFrame,
    run_date: date,
    rules: scd2.MergeRules = scd2.STANDARD_RULES,
) -> None:
    """Expire current versions that changed in ``source``. Historical versions are not rewritten."""
    current = scd2.get_current_versions(tx.read_or_empty(DIM_PROVIDER))
    tx.replace_partitions(
        DIM_PROVIDER, [True], scd2.expire_versions(current, source, run_date, rules)
    )


def insert_missing(tx: Transaction, source: DataFrame, run_date: date) -> None:
    """Insert new versions for source rows whose NPI has no current version."""
    tx.append(
        DIM_PROVIDER,
        scd2.build_new_versions(tx.read_or_empty(DIM_PROVIDER), source, run_date),
    )


def merge_versions(
    tx: Transaction,
    source: DataFrame,
    run_date: date,
    rules: scd2.MergeRules = scd2.STANDARD_RULES,
) -> None:
    """Run an SCD Type 2 merge: expire changed versions, then insert new ones."""
    expire_changed(tx, source, run_date, rules)
    insert_missing(tx, source, run_date)


def rebuild_flat(tx: Transaction) -> None:
    """Rebuild the flat (unversioned) provider dimension from the raw release."""
    tx.replace(
        DIM_PROVIDER_FLAT,
        build_provider_records(stage_prescribers(tx.read(RAW_CLAIMS))),
    )


def compact_history(tx: Transaction) -> None:
    """Write a copy of the dimension with its duplicate and unchanged versions merged."""
    tx.replace(DIM_PROVIDER_COMPACT, history.compact_versions(tx.read(DIM_PROVIDER)))


def repair_history(tx: Transaction) -> None:
    """Fix the dimension's gaps, overlaps and duplicate current rows, and map retired keys."""
    original_df = tx.read(DIM_PROVIDER)
    tx.replace(DIM_PROVIDER, history.repair_versions(original_df))
    tx.append(
        RETIRED_KEYS, history.find_retired_keys(original_df, tx.read(DIM_PROVIDER))
    )


def infer_missing(tx: Transaction) -> DataFrame:
    """Insert an inferred member for each fact table NPI that is missing from the dimension."""
    inferred = scd2.build_inferred_versions(tx.read(DIM_PROVIDER), tx.read(FCT_CLAIMS))
    return tx.append(DIM_PROVIDER, inferred)


def mask_names(tx: Transaction, mask: MaskingPolicy = NAME_MASK) -> None:
    """Bind ``mask`` to every table's name columns, so a join on NPI cannot expose a name."""
    for table in ALL_TABLES:
        for column in table.name_columns:
            tx.bind_mask(table, column, mask)
