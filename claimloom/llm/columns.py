"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_hex(value: Column | str) -> Column:
    """Format a bigint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def nest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained_cols), *extra_cols
    )
