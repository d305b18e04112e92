"""String cleaning and name formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and other whitespace are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def trim_upper_to_null(text: Column | str) -> Column:
    """Apply :func:`trim_to_null` and convert to Unicode uppercase."""
    return F.upper(trim_to_null(text))


def display_name(
    last_name: str, first_name: str, *, require_both: bool = False
) -> Column:
    """Format a name as "last, first".

    Null parts are omitted because organisations have no first name. With ``require_both``, the
    result is null if either part is null.
    """
    if require_both:
        return F.concat(last_name, F.lit(", "), first_name)
    return F.concat_ws(", ", last_name, first_name)
