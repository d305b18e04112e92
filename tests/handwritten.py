"""Helpers for running predefined queries on small inputs with hand-computed expected results."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import OPEN_END_DATE
from claimloom.sources.extracts import ALL_EXTRACTS
from tests.support import write_extract


def run_on(
    spark: SparkSession, folder: Path, query: Callable, **rows: Iterable
) -> DataFrame:
    """Run ``query`` on extracts populated with the given rows; all other extracts are empty."""
    for extract in ALL_EXTRACTS:
        write_extract(folder, extract, rows.pop(extract.name, []))
    assert not rows, f"no such extracts: {list(rows)}"
    return query(spark, str(folder))


def make_claim_row(
    npi=1,
    cost=1.0,
    *,
    drug=1,
    state="NY",
    specialty="Urology",
    claims=1,
    days=1,
    year=2025,
) -> tuple:
    """Build a row for the claims fact table."""
    return (npi, drug, state, specialty, claims, 0, float(cost), days, year)


def version(
    provider_key: int,
    npi=1,
    effective_date=date(2022, 1, 1),
    expiry_date=OPEN_END_DATE,
    *,
    name="Quill",
    specialty="Urology",
    state="NY",
    current: bool | None = None,
) -> tuple:
    """Build a provider dimension row. By default, it is current if it is open-ended."""
    is_current = expiry_date == OPEN_END_DATE if current is None else current
    return (
        provider_key,
        npi,
        name,
        specialty,
        state,
        effective_date,
        expiry_date,
        is_current,
    )
