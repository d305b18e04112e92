"""Type casting and cleaning of raw string columns for the staging layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import parse_amount, parse_count, parse_id, require_id
from claimloom.functions.text import trim_to_null, trim_upper_to_null
from claimloom.operators.joins import lookup
from claimloom.operators.ordering import max_row_by, group_by_hash

# Source releases suppress counts in this range, replacing them with the marker.
SUPPRESSION_MARKER = "*"
WITHHELD_MIN, WITHHELD_MAX = 1, 10

DRUG_NAME_COLUMNS = ("drug_name", "generic_name")


@dataclass(frozen=True)
class Measure:
    """A numeric staging column, with its raw source column and parser."""

    name: str
    source: str
    parse: Callable[[str], Column]

    def value(self) -> Column:
        """Return the parsed value, or null if it is missing, suppressed or unparseable."""
        return self.parse(self.source)

    def staged(self) -> Column:
        """Return the value as stored in staging, with nulls replaced by 0."""
        return F.coalesce(self.value(), F.lit(0))

    def is_missing(self) -> Column:
        return trim_to_null(self.source).isNull()

    def is_withheld(self) -> Column:
        return F.trim(self.source).eqNullSafe(SUPPRESSION_MARKER)


BENEFICIARIES = Measure("beneficiary_count", "tot_benes", parse_count)
CLAIMS = Measure("claim_count", "tot_clms", parse_count)
FILLS = Measure("total_30_day_fills", "tot_30day_fills", parse_amount)
DAY_SUPPLY = Measure("total_day_supply", "tot_day_suply", parse_count)
COST = Measure("total_drug_cost", "tot_drug_cst", parse_amount)
MEASURES = (BENEFICIARIES, CLAIMS, FILLS, DAY_SUPPLY, COST)

# Raw columns required to build a staged claim.
CLAIM_SOURCE_COLUMNS = (
    "prscrbr_npi",
    "brnd_name",
    "gnrc_name",
    *(measure.source for measure in MEASURES),
)


def is_stageable_claim() -> Column:
    """Return whether a raw row qualifies for the claim staging table."""
    return F.col("prscrbr_npi").isNotNull() & F.col("brnd_name").isNotNull()


def stage_claims(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Cast and clean raw rows that have an NPI and a brand name. An unparseable NPI fails the job.

    ``keep`` lists additional raw columns to pass through, such as the source file name.
    """
    return raw.filter(is_stageable_claim()).select(
        require_id("prscrbr_npi").alias("npi"),
        *_cleaned_drug_name_columns(),
        *(measure.staged().alias(measure.name) for measure in MEASURES),
        *keep,
    )


def stage_prescribers(raw: DataFrame) -> DataFrame:
    """Return distinct prescriber records. An NPI with two cities or spellings yields two rows."""
    return _select_prescriber_records(raw).distinct()


def stage_dominant_prescribers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the most frequent record per NPI so that joins to claims cannot fan out.

    Ties are broken by state, specialty, last name, first name and city, ascending with nulls last.
    """
    records = _select_prescriber_records(raw)
    sort_keys = [-F.col("count")]
    for name in ("state", "specialty", "last_name", "first_name", "city"):
        sort_keys += [F.col(name).isNull(), F.col(name)]
    return (
        records.groupBy(*records.columns)
        .count()
        .groupBy("npi")
        .agg(F.min(F.struct(*sort_keys)).alias("best"))
        .select("npi", "best.*")
        .select(*records.columns)
    )


def _select_prescriber_records(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("prscrbr_npi").isNotNull()).select(
        require_id("prscrbr_npi").alias("npi"),
        trim_to_null("prscrbr_last_org_name").alias("last_name"),
        trim_to_null("prscrbr_first_name").alias("first_name"),
        trim_upper_to_null("prscrbr_city").alias("city"),
        *state_and_specialty_columns(),
    )


def state_and_specialty_columns() -> list[Column]:
    """Return the cleaned prescriber state and specialty columns of a raw row."""
    return [
        trim_upper_to_null("prscrbr_state_abrvtn").alias("state"),
        trim_to_null("prscrbr_type").alias("specialty"),
    ]


def apply_prescriber_corrections(
    prescribers: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Overwrite staged values with the non-null values in ``corrections`` (one row per NPI).

    All records are retained, and ``corrected`` flags those in which a value changed.
    """
    columns = corrections.drop("npi").columns
    overrides = corrections.select("npi", F.struct(*columns).alias("fix"))
    values = {name: F.coalesce(f"fix.{name}", name) for name in columns}
    change_flags = F.array(
        *(~value.eqNullSafe(F.col(name)) for name, value in values.items())
    )
    joined = lookup(prescribers, overrides, ["npi"], "left")
    return joined.withColumns({**values, "corrected": F.array_max(change_flags)}).drop(
        "fix"
    )


def stage_latest_claims(raw: DataFrame) -> DataFrame:
    """Stage claims and deduplicate to the most recently loaded row per prescriber and drug.

    Ties are broken by file name and then the measures, so the result is independent of input order.
    """
    order_cols = (
        "loaded_at",
        "file_name",
        *(measure.name for measure in (CLAIMS, COST, DAY_SUPPLY, BENEFICIARIES, FILLS)),
    )
    return (
        group_by_hash(
            stage_claims(raw, keep=["file_name", "loaded_at"]),
            ["npi", *DRUG_NAME_COLUMNS],
        )
        .agg(
            max_row_by(order_cols).alias("last"),
            (F.count("*") - 1).alias("rows_replaced"),
        )
        .select(
            "npi",
            *DRUG_NAME_COLUMNS,
            *(f"last.{measure.name}" for measure in MEASURES),
            "last.file_name",
            "rows_replaced",
        )
    )


def validate_claims(raw: DataFrame) -> DataFrame:
    """Validate every raw row, parsing each value once. Invalid values never fail the job.

    Rows flagged as ``accepted`` have the staged claim columns. Rejected rows carry the full
    ``raw_row`` and list the violated rules in ``reasons``.
    """
    typed = raw.select(
        "*",
        parse_id("prscrbr_npi").alias("npi"),
        *_cleaned_drug_name_columns(),
        *(measure.value().alias(measure.name) for measure in MEASURES),
    )
    parse_failures = (
        F.col(measure.name).isNull()
        & ~F.trim(measure.source).isin("", SUPPRESSION_MARKER)
        for measure in MEASURES
    )
    rules = {
        "bad_npi": F.col("npi").isNull(),
        "missing_drug": F.col("drug_name").isNull() | F.col("generic_name").isNull(),
        "negative_cost": F.col(COST.name) < 0,
        "unreadable_measure": F.greatest(*parse_failures),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    is_valid = F.col("reasons") == ""
    return typed.withColumn("reasons", reasons).select(
        "npi",
        *DRUG_NAME_COLUMNS,
        *(F.zeroifnull(measure.name).alias(measure.name) for measure in MEASURES),
        "file_name",
        F.when(~is_valid, F.struct(*raw.columns)).alias("raw_row"),
        "reasons",
        is_valid.alias("accepted"),
    )


def _cleaned_drug_name_columns() -> list[Column]:
    return [
        trim_upper_to_null("brnd_name").alias("drug_name"),
        trim_upper_to_null("gnrc_name").alias("generic_name"),
    ]
