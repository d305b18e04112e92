"""Maintain the drug dimension and claim fact table, whose surrogate keys must stay in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimloom.operators import scd2, spend, star
from claimloom.sources.warehouse import Transaction
from claimloom.tables import (
    DIM_DRUG,
    DIM_PROVIDER,
    FCT_CLAIMS,
    SPEND_SUMMARY,
    STG_CLAIMS,
)


def rebuild_drugs(tx: Transaction) -> None:
    """Key the staged drugs afresh, and empty the fact, whose old keys are now void."""
    tx.replace(DIM_DRUG, star.build_drug_dimension(tx.read(STG_CLAIMS)))
    tx.truncate(FCT_CLAIMS)


def add_new_drugs(tx: Transaction, claims: DataFrame) -> DataFrame:
    """Append drugs in ``claims`` that are missing from the dimension, and return the new rows."""
    return tx.append(DIM_DRUG, star.find_new_drugs(tx.read_or_empty(DIM_DRUG), claims))


def replace_year(tx: Transaction, reporting_year: int) -> None:
    """Overwrite the year's fact partition from staged claims, leaving other partitions untouched."""
    claims = tx.read(STG_CLAIMS)
    providers = scd2.get_current_versions(tx.read(DIM_PROVIDER))
    fact = star.build_clustered_claim_fact(
        claims, tx.read(DIM_DRUG), providers, reporting_year
    )
    tx.replace_partitions(FCT_CLAIMS, [reporting_year], fact, laid_out=True)


def write_clustered_fact(tx: Transaction, fact: DataFrame) -> None:
    """Overwrite the fact table with already persisted rows, clustered by state and specialty."""
    tx.replace(FCT_CLAIMS, fact, expected_rows=fact.count())


def rebuild_summary(tx: Transaction) -> None:
    """Rebuild the yearly totals by state and specialty, including all subtotals."""
    tx.replace(SPEND_SUMMARY, spend.rollup(tx.read(FCT_CLAIMS)))
