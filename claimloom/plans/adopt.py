"""Bootstrap a warehouse from extracts of external tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom import tables
from claimloom.operators.star import with_generic_flag
from claimloom.plans import providers
from claimloom.session import run_concurrently
from claimloom.sources import extracts
from claimloom.sources.extracts import Extract
from claimloom.sources.warehouse import Transaction, Warehouse

# Target warehouse table for each extract.
TABLE_BY_EXTRACT = {
    extracts.RAW_CLAIMS: tables.RAW_CLAIMS,
    extracts.LOAD_LOG: tables.LOAD_LOG,
    extracts.PROVIDER_VERSIONS: tables.DIM_PROVIDER,
    extracts.DRUG_CATALOG: tables.DIM_DRUG,
    extracts.CLAIM_HISTORY: tables.FCT_CLAIMS,
    extracts.DQ_LOG: tables.DQ_RESULTS,
}


def import_extracts(
    warehouse: Warehouse,
    folder: str,
    *,
    copy: Iterable[Extract] = (),
    attach: Iterable[Extract] = (),
) -> None:
    """Import extracts as warehouse tables and mask prescriber names, in a single commit.

    Extracts in ``copy`` are rewritten in the warehouse's layout. Extracts in ``attach`` are read
    in place, which avoids a copy and suits read-only tables.
    """
    with warehouse.transaction() as tx:
        for extract in attach:
            tx.truncate(TABLE_BY_EXTRACT[extract])
            tx.attach(TABLE_BY_EXTRACT[extract], extract.path(folder))
        run_concurrently(
            tx.spark, *(partial(_copy_extract, tx, extract, folder) for extract in copy)
        )
        providers.mask_names(tx)


def _copy_extract(tx: Transaction, extract: Extract, folder: str) -> None:
    table = TABLE_BY_EXTRACT[extract]
    df = extract.read(tx.spark, folder)
    tx.replace(
        table,
        _add_missing_columns(extract, df),
        df.count() if table.cluster_by else None,
    )


def _add_missing_columns(extract: Extract, df: DataFrame) -> DataFrame:
    """Add the columns of the warehouse schema that are missing from the extract."""
    if extract is extracts.DRUG_CATALOG:
        return with_generic_flag(df)
    if extract is extracts.LOAD_LOG:
        missing_cols = tables.LOAD_LOG.columns.keys() - extract.columns.keys()
        return df.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
    return df
