"""Populate the staging layer from the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import parse_id
from claimloom.operators import staging
from claimloom.operators.history import UPDATE_ORDER
from claimloom.operators.ordering import latest_per_key
from claimloom.sources.warehouse import Transaction
from claimloom.tables import (
    CORRECTED_CLAIMS,
    QUARANTINED_CLAIMS,
    RAW_CLAIMS,
    STG_CLAIMS,
    STG_PRESCRIBERS,
)


def rebuild_prescribers(
    tx: Transaction, *, one_per_npi: bool = False, skip_bad_npis: bool = False
) -> None:
    """Rebuild prescriber staging with all distinct records, or the most frequent one per NPI."""
    stage_fn = (
        staging.stage_dominant_prescribers if one_per_npi else staging.stage_prescribers
    )
    raw = tx.read(RAW_CLAIMS)
    if skip_bad_npis:
        raw = raw.filter(parse_id("prscrbr_npi").isNotNull())
    tx.replace(STG_PRESCRIBERS, stage_fn(raw))


def rebuild_claims(tx: Transaction) -> None:
    """Rebuild the claim staging table."""
    tx.replace(
        STG_CLAIMS, staging.stage_claims(tx.read(RAW_CLAIMS), keep=["file_name"])
    )


def rebuild_screened_claims(tx: Transaction) -> None:
    """Rebuild claim staging from valid raw rows, and quarantine invalid rows unchanged."""
    tx.truncate(STG_CLAIMS)
    tx.truncate(QUARANTINED_CLAIMS)
    append_claims(tx, tx.read(RAW_CLAIMS), quarantine=True)


def append_claims(tx: Transaction, raw: DataFrame, *, quarantine: bool = False) -> None:
    """Append raw rows to staging. An invalid NPI fails the job unless ``quarantine`` is set."""
    if quarantine:
        validated_df = tx.append_accepted(STG_CLAIMS, staging.validate_claims(raw))
        rejected_df = validated_df.filter(~F.col("accepted"))
        tx.append(QUARANTINED_CLAIMS, rejected_df.select("raw_row.*", "reasons"))
    else:
        tx.append(STG_CLAIMS, staging.stage_claims(raw, keep=["file_name"]))


def rebuild_corrected_claims(tx: Transaction) -> None:
    """Rebuild the corrected claims table with the latest record per prescriber and drug."""
    tx.replace(CORRECTED_CLAIMS, staging.stage_latest_claims(tx.read(RAW_CLAIMS)))


def correct_prescriber(tx: Transaction, npi: int, **values: str | None) -> None:
    """Update columns in one NPI's staged records. The next SCD2 merge versions the change."""
    unknown_columns = values.keys() - STG_PRESCRIBERS.columns.keys()
    if unknown_columns:
        raise ValueError(
            f"{STG_PRESCRIBERS.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    column_updates = {
        name: F.when(F.col("npi") == npi, F.lit(value)).otherwise(F.col(name))
        for name, value in values.items()
    }
    tx.replace(STG_PRESCRIBERS, tx.read(STG_PRESCRIBERS).withColumns(column_updates))


def correct_from_updates(tx: Transaction, updates: DataFrame) -> DataFrame:
    """Apply the state and specialty from each NPI's latest update to staging, where provided.

    Returns the ``corrected_rows`` count for each NPI that changed.
    """
    corrections_df = updates.select("npi", "state", "specialty", *UPDATE_ORDER)
    latest_df = latest_per_key(corrections_df, ["npi"], UPDATE_ORDER)
    records = staging.apply_prescriber_corrections(
        tx.read(STG_PRESCRIBERS), latest_df.drop(*UPDATE_ORDER)
    )
    tx.replace(STG_PRESCRIBERS, records)
    return (
        records.filter("corrected")
        .groupBy("npi")
        .agg(F.count("*").alias("corrected_rows"))
    )
