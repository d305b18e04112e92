"""Runtime configuration for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from claimloom.functions.dates import utc_now

_CONFIG_PREFIX = "spark.claimloom."


@dataclass(frozen=True)
class Settings:
    """The warehouse location, run date and reporting year for a run.

    With ``quarantine``, staging quarantines invalid raw rows instead of zeroing their measures or
    failing on their NPI. Check results are logged with the current time, unless ``checked_at``
    overrides it for a backdated run.
    """

    warehouse: str
    run_date: date
    reporting_year: int
    quarantine: bool = False
    checked_at: datetime | None = None

    @classmethod
    def from_session(
        cls,
        spark: SparkSession,
        *,
        warehouse: str | None = None,
        run_date: date | None = None,
        reporting_year: int | None = None,
        quarantine: bool = False,
    ) -> Settings:
        """Build settings, falling back to ``spark.claimloom.*``; the run date defaults to today."""

        def get_config(key: str) -> str | None:
            return spark.conf.get(_CONFIG_PREFIX + key, None)

        warehouse = warehouse or get_config("warehouse")
        if not warehouse:
            raise ValueError(
                f"no warehouse given, and {_CONFIG_PREFIX}warehouse is not set"
            )
        run_date = run_date or date.fromisoformat(
            get_config("runDate") or str(utc_now().date())
        )
        reporting_year = reporting_year or int(
            get_config("reportingYear") or run_date.year
        )
        quarantine = quarantine or get_config("quarantine") == "true"
        return cls(warehouse, run_date, reporting_year, quarantine)
