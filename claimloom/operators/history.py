"""Query, validate and repair the SCD Type 2 history of the provider dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import (
    OPEN_END_DATE,
    month_number,
    month_start,
    to_utc_date,
)
from claimloom.operators.joins import lookup
from claimloom.operators.ordering import (
    max_row_by,
    integer_block,
    latest_per_key,
    with_island,
    with_preceding_aggregates,
)
from claimloom.operators.star import build_provider_records
from claimloom.sources.scratch import materialize

_VERSION_ORDER = ("effective_date", "provider_key")

# Sort order for a prescriber's updates; the latest takes precedence.
UPDATE_ORDER = ("changed_at", "update_id")


def get_version_history(dimension: DataFrame, npi: int) -> DataFrame:
    """Return the version history of one prescriber, oldest first."""
    return dimension.filter(F.col("npi") == npi).orderBy(*_VERSION_ORDER)


def build_timeline(dimension: DataFrame, until: date) -> DataFrame:
    """Return each version with its version number, change type and days valid up to ``until``."""
    versions = _with_preceding_versions(
        dimension,
        sums={"earlier": F.lit(1)},
        maxima={"previous": F.struct(*_VERSION_ORDER, "state", "specialty")},
    )
    state_changed = ~F.col("state").eqNullSafe(F.col("previous.state"))
    specialty_changed = ~F.col("specialty").eqNullSafe(F.col("previous.specialty"))
    change_kind = (
        F.when(F.col("earlier") == 0, "first")
        .when(state_changed & specialty_changed, "both")
        .when(state_changed, "state")
        .when(specialty_changed, "specialty")
        .otherwise("none")
    )
    days_valid = F.datediff(F.least("expiry_date", F.lit(until)), "effective_date") + 1
    return versions.select(
        "provider_key",
        "npi",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "effective_date",
        "state",
        "specialty",
        F.col("previous.state").alias("previous_state"),
        F.col("previous.specialty").alias("previous_specialty"),
        change_kind.alias("change_kind"),
        F.greatest(days_valid, F.lit(0)).alias("days_valid"),
    )


def find_integrity_violations(dimension: DataFrame) -> DataFrame:
    """Find invalid date ranges and current flags, returning one row per version and violation."""
    is_inverted = _has_inverted_dates()
    is_current = F.col("is_current")
    versions = _with_preceding_versions(
        dimension,
        sums={"earlier": F.lit(1)},
        maxima={"covered_until": F.when(~is_inverted, F.col("expiry_date"))},
        totals={"versions": F.lit(1), "current_versions": is_current.cast("int")},
    )
    is_last = F.col("earlier") + 1 == F.col("versions")
    days_since_prior_expiry = F.datediff("effective_date", "covered_until")
    checks = {
        "inverted": is_inverted,
        "wrong_flag": is_current != (F.col("expiry_date") == F.lit(OPEN_END_DATE)),
        "many_current": is_current & (F.col("current_versions") > 1),
        "no_current": is_last & (F.col("current_versions") == 0),
        "overlap": ~is_inverted & (days_since_prior_expiry <= 0),
        "gap": ~is_inverted & (days_since_prior_expiry > 1),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return versions.select(
        "provider_key", "npi", F.explode(violations).alias("problem")
    ).filter(F.col("problem").isNotNull())


def compact_versions(dimension: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent versions with the same NPI, state and specialty.

    A merged version keeps the smallest key and the latest name. Versions with inverted date
    ranges cover no days and are dropped.
    """
    group_cols = ["npi", "specialty", "state"]
    merge_aggs = [
        F.min("provider_key").alias("provider_key"),
        F.max("expiry_date").alias("expiry_date"),
        F.bool_or("is_current").alias("is_current"),
    ]
    daily_versions = (
        dimension.filter(~_has_inverted_dates())
        .groupBy(*group_cols, "effective_date")
        .agg(
            *merge_aggs,
            max_row_by(_VERSION_ORDER, ["provider_name"]).alias("newest"),
            F.count("*").alias("versions"),
        )
    )
    return (
        with_island(
            daily_versions,
            group_cols,
            F.unix_date("effective_date"),
            F.unix_date("expiry_date"),
        )
        .groupBy(*group_cols, "island")
        .agg(
            *merge_aggs,
            F.max("newest")["provider_name"].alias("provider_name"),
            F.min("effective_date").alias("effective_date"),
            F.sum("versions").alias("versions_merged"),
        )
        .select(*dimension.columns, "versions_merged")
    )


def repair_versions(dimension: DataFrame) -> DataFrame:
    """Recompute expiry dates so each NPI has a contiguous timeline and at most one current row.

    Effective dates are trusted: each version expires the day before the next one starts. Versions
    with the same effective date are deduplicated, preferring a current row, then the latest
    expiry, then the highest key. Inverted date ranges are dropped. An NPI stays current if any
    remaining version is flagged current or open-ended; otherwise it keeps its latest expiry date.
    """
    attribute_cols = ["provider_name", "specialty", "state"]
    valid_until = F.when(F.col("is_current"), F.lit(OPEN_END_DATE)).otherwise(
        F.col("expiry_date")
    )
    # Deduplicate to one row per NPI and day, which bounds window size by the number of days.
    daily_versions = (
        dimension.filter(~_has_inverted_dates())
        .withColumn("until", valid_until)
        .groupBy("npi", "effective_date")
        .agg(
            max_row_by(["is_current", "until", "provider_key"], attribute_cols).alias(
                "version"
            )
        )
    )
    npi_window = Window.partitionBy("npi").orderBy("effective_date")
    day_before_next_start = F.date_sub(F.lead("effective_date").over(npi_window), 1)
    expiry = F.coalesce(day_before_next_start, F.max("version.until").over(npi_window))
    return (
        daily_versions.select(
            "npi", "version.*", "effective_date", expiry.alias("expiry_date")
        )
        .withColumn("is_current", F.col("expiry_date") == F.lit(OPEN_END_DATE))
        .select(*dimension.columns)
    )


def find_retired_keys(dimension: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the keys removed by :func:`repair_versions`.

    Each row includes the reason and the surviving key with the same effective date, if any.
    """
    retired = dimension.join(
        repaired.select("provider_key").distinct(), "provider_key", "left_anti"
    )
    surviving = repaired.select(
        "npi", "effective_date", F.col("provider_key").alias("kept_key")
    )
    reason = (
        F.when(_has_inverted_dates(), "ends_before_start")
        .otherwise("same_start")
        .alias("reason")
    )
    return (
        lookup(
            retired, surviving, ["npi", "effective_date"], "left", counted_in=dimension
        )
        .select(F.col("provider_key").alias("retired_key"), "kept_key", "npi", reason)
        .distinct()
    )


def rebuild_from_updates(updates: DataFrame) -> DataFrame:
    """Rebuild contiguous versions from updates by event date, regardless of arrival order."""
    # Deduplicate to one row per NPI and day, which bounds window size by the number of days.
    daily_updates = latest_per_key(
        build_provider_records(updates, UPDATE_ORDER).withColumn(
            "effective_date", to_utc_date("changed_at")
        ),
        ["npi", "effective_date"],
        UPDATE_ORDER,
    )
    npi_window = Window.partitionBy("npi").orderBy("effective_date")
    tracked_attrs = F.struct("state", "specialty")
    next_start = F.lead("effective_date").over(npi_window)
    return (
        daily_updates.withColumn(
            "starts", ~tracked_attrs.eqNullSafe(F.lag(tracked_attrs).over(npi_window))
        )
        .filter(F.col("starts"))
        .select(
            "npi",
            "provider_name",
            "specialty",
            "state",
            "effective_date",
            F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE)).alias(
                "expiry_date"
            ),
            next_start.isNull().alias("is_current"),
        )
    )


def join_to_valid_version(
    fact: DataFrame, dimension: DataFrame, *, month: int = 7, day: int = 1
) -> DataFrame:
    """Left-join each claim to the provider version valid as of the given day of its year.

    Date ranges are first resolved on the dimension to one row per NPI and reporting year, so the
    point-in-time join is a plain equi-join that cannot fan out.
    """
    # Safe to collect: at most 9,999 distinct years.
    years = fact.select("reporting_year").filter(
        F.col("reporting_year").between(1, OPEN_END_DATE.year)
    )
    as_of_dates = [date(year, month, day) for (year,) in years.distinct().collect()]
    candidates = (
        dimension.withColumn("day", F.explode(F.lit(as_of_dates).cast("array<date>")))
        .filter(F.col("day").between(F.col("effective_date"), F.col("expiry_date")))
        .select(
            "npi",
            F.year("day").alias("reporting_year"),
            *_VERSION_ORDER,
            "state",
            "specialty",
        )
    )
    # Materialize for accurate size statistics; Spark's estimate ignores the explode by year.
    versions = materialize(
        latest_per_key(candidates, ["npi", "reporting_year"], _VERSION_ORDER)
    )
    claims = fact.select(
        "npi", "drug_key", "reporting_year", "claim_count", "total_drug_cost"
    )
    return lookup(
        claims, versions.drop("effective_date"), ["npi", "reporting_year"], "left"
    ).select(*claims.columns, "provider_key", "state", "specialty")


def compute_monthly_headcount(
    dimension: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count prescribers per state on the first of each month, and those new since the prior month.

    Versions are merged into contiguous intervals per NPI and state. Identical intervals are
    aggregated before exploding into months, which avoids a dimension-by-calendar cross join.
    """
    range_start = month_number(F.lit(first_month))
    range_end = month_number(F.lit(last_month))
    # Include the month before the range to identify new arrivals in its first month.
    span_start = F.greatest(
        month_number(F.date_sub("effective_date", 1)) + 1, range_start - 1
    )
    span_end = F.least(month_number(F.col("expiry_date")), range_end)
    spans = (
        dimension.filter(span_start <= span_end)
        .groupBy("npi", "state", span_start.alias("first"))
        .agg(F.max(span_end).alias("last"))
    )
    interval_counts = (
        with_island(spans, ["npi", "state"], F.col("first"), F.col("last"))
        .groupBy("npi", "state", "island")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("state", "first", "last")
        .count()
    )
    arrival_count = F.when(F.col("month") == F.col("first"), F.col("count")).otherwise(
        0
    )
    return (
        interval_counts.withColumn("month", F.explode(F.sequence("first", "last")))
        .filter(F.col("month") >= range_start)
        .groupBy(month_start(F.col("month")).alias("month_start"), "state")
        .agg(
            F.sum("count").alias("prescribers"), F.sum(arrival_count).alias("arrivals")
        )
    )


def _has_inverted_dates() -> Column:
    return F.col("expiry_date") < F.col("effective_date")


def _with_preceding_versions(dimension: DataFrame, **aggregates) -> DataFrame:
    """Apply :func:`with_preceding_aggregates` per NPI. Unique keys bound the size of each block."""
    block = F.struct("effective_date", integer_block("provider_key", bits=20))
    return with_preceding_aggregates(
        dimension, ["npi"], _VERSION_ORDER, block, **aggregates
    )
