"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel expiry date for the current version of a record.
OPEN_END_DATE = date(9999, 12, 31)

_SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_number(date_col: Column) -> Column:
    """Return the month index of ``date_col``, where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`month_number`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )
