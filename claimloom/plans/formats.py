"""File formats that are defined once per warehouse and referenced by name in each load."""

from __future__ import annotations

from dataclasses import asdict

from claimloom.functions.delimited import RELEASE_CSV, FileFormat
from claimloom.sources.warehouse import Snapshot, Transaction


def save_format(tx: Transaction, file_format: FileFormat) -> None:
    """Save a file format under its name, overwriting any existing definition."""
    tx.record_progress(f"format/{file_format.name}", asdict(file_format))


def get_format(snapshot: Snapshot, name: str) -> FileFormat:
    """Look up a file format by name. The built-in ``RELEASE_CSV`` is available unless overridden."""
    definition = snapshot.progress(f"format/{name}")
    if definition is None and name != RELEASE_CSV.name:
        raise LookupError(f"{snapshot.warehouse.root.path} has no file format {name}")
    return FileFormat(**definition) if definition else RELEASE_CSV
