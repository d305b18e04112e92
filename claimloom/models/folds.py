"""Deterministic train/test split by prescriber."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

_HELD_OUT_ONE_IN = 5


def assign_fold(npi: Column) -> Column:
    """Assign NPIs divisible by 5 to 'test' and the rest to 'train', so no prescriber is in both."""
    return F.when(npi % _HELD_OUT_ONE_IN == 0, TEST).otherwise(TRAIN)
