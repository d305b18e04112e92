"""Initial load and merge logic for the SCD Type 2 provider dimension.

A merge first expires current rows that differ from the source, then inserts the source rows of
every NPI left without a current row. The source must have the schema produced by
:func:`claimloom.operators.star.build_provider_records`. Either side may have many rows per NPI,
so the source is aggregated to each attribute's min and max to avoid pairwise row comparisons.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import OPEN_END_DATE
from claimloom.operators.joins import lookup
from claimloom.operators.keys import get_next_key, with_dense_keys
from claimloom.operators.ordering import max_row_by
from claimloom.sources.scratch import materialize


@dataclass(frozen=True)
class MergeRules:
    """Rules that determine when a current row expires.

    Attributes:
        tracked: the columns whose changes trigger a new version.
        null_safe: whether a transition to or from null counts as a change.
        close_missing: whether to expire NPIs that are missing from the source.
        one_current: whether only the unchanged row with the highest key stays current per NPI.
    """

    tracked: tuple[str, ...] = ("specialty", "state")
    null_safe: bool = False
    close_missing: bool = False
    one_current: bool = False


STANDARD_RULES = MergeRules()

# With one source row per NPI, these rules leave exactly one current row for each source NPI.
STRICT_RULES = MergeRules(null_safe=True, close_missing=True, one_current=True)


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return the rows flagged as current."""
    return dimension.filter(F.col("is_current"))


def create_current_versions(
    source: DataFrame, effective_date: date | Column, start_key: int = 1
) -> DataFrame:
    """Create a current version with a new surrogate key per source row. Also used on initial load."""
    return with_dense_keys(source, "provider_key", start=start_key).withColumns(
        {
            "effective_date": F.lit(effective_date),
            "expiry_date": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True),
        }
    )


def expire_versions(
    current_df: DataFrame,
    source: DataFrame,
    run_date: date,
    rules: MergeRules = STANDARD_RULES,
) -> DataFrame:
    """Return all rows of ``current_df``, expiring outdated ones as of the day before ``run_date``."""
    is_outdated = _has_value_change(rules.tracked)
    if rules.null_safe:
        is_outdated |= _has_null_change(rules.tracked)
    if rules.close_missing:
        is_outdated |= F.col("source_rows").isNull()
    flagged_df = lookup(
        current_df, _summarise_by_npi(source, rules.tracked), ["npi"], "left"
    ).select(*current_df.columns, (~is_outdated).alias("stays"))
    is_current = F.col("stays")
    if rules.one_current:
        flagged_df = materialize(flagged_df)
        latest_keys_df = (
            flagged_df.filter(is_current)
            .groupBy("npi")
            .agg(F.max("provider_key").alias("newest_key"))
        )
        flagged_df = lookup(flagged_df, latest_keys_df, ["npi"], "left")
        is_current = F.col("provider_key").eqNullSafe(F.col("newest_key"))
    expiry_date = F.when(is_current, F.col("expiry_date")).otherwise(
        F.lit(run_date - timedelta(days=1))
    )
    updated_df = flagged_df.withColumns(
        {"expiry_date": expiry_date, "is_current": is_current}
    )
    return updated_df.select(*current_df.columns)


def build_new_versions(
    dimension: DataFrame, source: DataFrame, run_date: date
) -> DataFrame:
    """Build a new version for each source row whose NPI has no current row in ``dimension``."""
    current_npis_df = get_current_versions(dimension).select("npi").distinct()
    unmatched_df = lookup(source, current_npis_df, ["npi"], "left_anti")
    return create_current_versions(
        unmatched_df, run_date, get_next_key(dimension, "provider_key")
    )


def build_inferred_versions(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Build inferred members for NPIs with claims but no dimension row, so reports include them.

    Each is effective from the NPI's first year and takes the state and specialty of its latest.
    The name includes the NPI, because reports would combine identical names into one prescriber.
    """
    year = F.col("reporting_year")
    # Materialize so Spark cannot push the join below this aggregate expecting a broadcast, then
    # sort every claim by NPI when the dimension turns out to be too large to broadcast.
    year_ranges_df = materialize(
        fact.groupBy("npi", "specialty", "state").agg(
            F.min(year).alias("first_year"), F.max(year).alias("last_year")
        )
    )
    inferred_df = (
        year_ranges_df.join(dimension.select("npi").distinct(), "npi", "left_anti")
        .groupBy("npi")
        .agg(
            F.concat(F.lit("Unknown prescriber "), "npi").alias("provider_name"),
            max_row_by(["last_year"], ["specialty", "state"]).alias("last"),
            F.min("first_year").alias("first_year"),
        )
        .select("npi", "provider_name", "last.specialty", "last.state", "first_year")
    )
    effective_date = F.make_date("first_year", F.lit(1), F.lit(1))
    return create_current_versions(
        inferred_df, effective_date, get_next_key(dimension, "provider_key")
    ).drop("first_year")


def preview_merge(dimension: DataFrame, source: DataFrame) -> DataFrame:
    """Dry-run a standard merge, reporting per NPI its effect and any change type it would miss."""
    tracked_cols = STANDARD_RULES.tracked
    name_cols = ["provider_name"]
    source_summary_df = materialize(
        _summarise_by_npi(source, [*tracked_cols, *name_cols])
    )
    current_summary_df = (
        lookup(
            get_current_versions(dimension).select("npi", *tracked_cols, *name_cols),
            source_summary_df,
            ["npi"],
            "left",
        )
        .groupBy("npi")
        .agg(
            F.count("*").alias("current_rows"),
            F.count_if(_has_value_change(tracked_cols)).alias("rows_to_expire"),
            F.bool_or(_has_null_change(tracked_cols)).alias("null_change"),
            F.bool_or(_has_value_change(name_cols) | _has_null_change(name_cols)).alias(
                "renamed"
            ),
        )
    )
    change_kind = (
        F.when(F.col("current_rows") == 0, "new")
        .when(F.col("source_rows") == 0, "absent")
        .when(F.col("rows_to_expire") > 0, "changed")
        .when(F.col("null_change"), "null_change")
        .when(F.col("renamed"), "renamed")
        .otherwise("same")
    )
    all_expired = F.col("rows_to_expire") == F.col("current_rows")
    count_cols = ["source_rows", "current_rows", "rows_to_expire"]
    return (
        current_summary_df.join(
            source_summary_df.select("npi", "source_rows"), "npi", "full"
        )
        .fillna(0, count_cols)
        .select(
            "npi",
            change_kind.alias("change_kind"),
            *count_cols,
            F.when(all_expired, F.col("source_rows"))
            .otherwise(0)
            .alias("rows_to_insert"),
        )
    )


def _summarise_by_npi(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per NPI with its row count and each column's min, max and has-null flag."""
    return source.groupBy("npi").agg(
        F.count("*").alias("source_rows"),
        *(F.min(name).alias(f"least_{name}") for name in columns),
        *(F.max(name).alias(f"greatest_{name}") for name in columns),
        *(F.bool_or(F.col(name).isNull()).alias(f"null_{name}") for name in columns),
    )


def _has_value_change(columns: Sequence[str]) -> Column:
    """Check whether any source value differs from this row's value, where both are non-null."""
    return _any_true(
        (F.col(name) != F.col(f"least_{name}"))
        | (F.col(name) != F.col(f"greatest_{name}"))
        for name in columns
    )


def _has_null_change(columns: Sequence[str]) -> Column:
    """Check whether any source value is null where this row's value is not, or vice versa."""
    return _any_true(
        F.when(F.col(name).isNull(), F.col(f"least_{name}").isNotNull()).otherwise(
            F.col(f"null_{name}")
        )
        for name in columns
    )


def _any_true(conditions) -> Column:
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))
