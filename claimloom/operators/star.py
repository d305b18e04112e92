"""Builders for the star schema's dimension and fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.hashing import deterministic_random
from claimloom.functions.text import display_name
from claimloom.operators.joins import equi_join, lookup
from claimloom.operators.keys import get_next_key, with_dense_keys
from claimloom.operators.staging import DRUG_NAME_COLUMNS
from claimloom.sources import layout
from claimloom.sources.scratch import materialize
from claimloom.tables import FCT_CLAIMS

_FACT_MEASURES = (
    "claim_count",
    "beneficiary_count",
    "total_drug_cost",
    "total_day_supply",
)
_CLAIM_COLUMNS = ("npi", "drug_key", *_FACT_MEASURES)
_JOIN_KEY_SETS = [["npi"], list(DRUG_NAME_COLUMNS)]


def build_provider_records(
    prescribers: DataFrame,
    extra_cols: Sequence[str] = (),
    *,
    require_both_names: bool = False,
) -> DataFrame:
    """Build unversioned provider dimension rows, one per staged record, omitting the city."""
    name = display_name("last_name", "first_name", require_both=require_both_names)
    return prescribers.select(
        "npi", name.alias("provider_name"), "specialty", "state", *extra_cols
    )


def is_generic() -> Column:
    """Return whether the drug name equals its generic name. Null names count as brands."""
    return F.coalesce(F.col("drug_name") == F.col("generic_name"), F.lit(False))


def with_generic_flag(drugs: DataFrame) -> DataFrame:
    """Add ``is_generic`` as 'Y' or 'N'."""
    return drugs.withColumn("is_generic", F.when(is_generic(), "Y").otherwise("N"))


def drop_null_drug_names(df: DataFrame) -> DataFrame:
    """Drop rows where either drug name is null, as they are excluded from the fact table."""
    return df.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())


def build_drug_dimension(claims: DataFrame) -> DataFrame:
    """Build one row per distinct staged drug name pair, with surrogate keys from 1 in name order."""
    return _assign_drug_keys(claims.select(*DRUG_NAME_COLUMNS).distinct(), start=1)


def find_new_drugs(drugs: DataFrame, claims: DataFrame) -> DataFrame:
    """Return dimension rows for drugs in ``claims`` but not ``drugs``, keyed above existing keys."""
    names = claims.select(*DRUG_NAME_COLUMNS).distinct()
    existing_names = drugs.select(*DRUG_NAME_COLUMNS).distinct()
    new_names = equi_join(
        names, existing_names, DRUG_NAME_COLUMNS, "left_anti", null_safe=True
    )
    return _assign_drug_keys(new_names, start=get_next_key(drugs, "drug_key"))


def _assign_drug_keys(names: DataFrame, start: int) -> DataFrame:
    return with_generic_flag(with_dense_keys(names, "drug_key", start))


def build_claim_fact(
    claims: DataFrame,
    drugs: DataFrame,
    providers: DataFrame,
    reporting_year: int | Column,
    *,
    match_unnamed_drugs: bool = False,
) -> DataFrame:
    """Build one fact row per staged claim and matching ``providers`` row, joined on NPI.

    Pass only the current versions of an SCD type 2 dimension, or claims fan out across versions.
    Claims with a null drug name are dropped unless ``match_unnamed_drugs`` is set. A drug with
    multiple surrogate keys resolves to the smallest, so it never duplicates a claim.
    """
    provider_lookup = providers.select("npi", "state", "specialty")
    join = partial(lookup, counted_in=claims)
    keyed_claims = join(
        claims,
        _build_drug_key_lookup(drugs),
        DRUG_NAME_COLUMNS,
        null_safe=match_unnamed_drugs,
    )
    fact = join(keyed_claims.select(*_CLAIM_COLUMNS), provider_lookup, ["npi"])
    return FCT_CLAIMS.conform(fact.withColumn("reporting_year", F.lit(reporting_year)))


def build_clustered_claim_fact(
    claims: DataFrame, drugs: DataFrame, providers: DataFrame, reporting_year: int
) -> DataFrame:
    """Build the rows of :func:`build_claim_fact` in the fact table's clustered layout.

    Claims are scanned twice: once to count and once to join. The counts per NPI and per drug
    identify the hot keys of both joins and determine the size of each cluster.
    """
    counts = materialize(
        drop_null_drug_names(claims)
        .groupingSets(_JOIN_KEY_SETS, "npi", *DRUG_NAME_COLUMNS)
        .count()
    )
    drug_counts = counts.filter(F.col("drug_name").isNotNull())
    npi_counts = counts.filter(F.col("drug_name").isNull()).drop(*DRUG_NAME_COLUMNS)
    cluster_cols = FCT_CLAIMS.cluster_by
    provider_counts = providers.select("npi", *cluster_cols).join(npi_counts, "npi")
    offsets = layout.compute_cluster_offsets(provider_counts, cluster_cols)
    provider_lookup = materialize(
        lookup(
            provider_counts, offsets, cluster_cols, null_safe=True, counted_in=providers
        )
    )
    total_rows = provider_lookup.agg(F.zeroifnull(F.sum("count"))).first()[0]

    keyed_claims = lookup(
        claims,
        _build_drug_key_lookup(drugs),
        DRUG_NAME_COLUMNS,
        counted_in=drug_counts,
        weight="count",
    )
    keyed_claims = keyed_claims.select(*_CLAIM_COLUMNS)
    fact = lookup(
        keyed_claims, provider_lookup, ["npi"], counted_in=npi_counts, weight="count"
    )
    # Bound the salt by the prescriber's row count so their rows span a minimal range of the cluster.
    salt = F.hash("npi") + F.pmod(deterministic_random(keyed_claims), F.col("count"))
    salted_fact = fact.withColumns(
        {"reporting_year": F.lit(reporting_year), "draw": salt}
    )
    return layout.cluster_by_offsets(
        salted_fact, FCT_CLAIMS.sort_columns, F.col("draw"), total_rows
    )


def _build_drug_key_lookup(drugs: DataFrame) -> DataFrame:
    return drugs.groupBy(*DRUG_NAME_COLUMNS).agg(F.min("drug_key").alias("drug_key"))


def build_claim_detail(
    fact: DataFrame, providers: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Denormalize claims by joining each to its drug and every matching row in ``providers``."""
    claims = fact.select("npi", "drug_key", "claim_count", "total_drug_cost")
    provider_lookup = providers.select("npi", "provider_name", "specialty", "state")
    drug_lookup = with_generic_flag(drugs).select("drug_key", "drug_name", "is_generic")
    enriched_claims = lookup(claims, provider_lookup, ["npi"])
    return lookup(enriched_claims, drug_lookup, ["drug_key"], counted_in=fact).select(
        "provider_name",
        "specialty",
        "state",
        "drug_name",
        "is_generic",
        "claim_count",
        "total_drug_cost",
    )
