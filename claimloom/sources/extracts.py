"""Parquet extract definitions for the raw release, warehouse tables, feeds and logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom import tables


@dataclass(frozen=True, eq=False)
class Extract:
    """A ``<name>.parquet`` file or folder and its declared schema."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return tables.to_ddl(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))


def _columns_except(table: tables.Table, *excluded: str) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in excluded
    }


RAW_CLAIMS = Extract("raw_claims", tables.RAW_CLAIMS.columns)
CLAIM_HISTORY = Extract("claim_history", tables.FCT_CLAIMS.columns)
PROVIDER_VERSIONS = Extract("provider_versions", tables.DIM_PROVIDER.columns)
DRUG_CATALOG = Extract("drug_catalog", _columns_except(tables.DIM_DRUG, "is_generic"))
DQ_LOG = Extract("dq_log", tables.DQ_RESULTS.columns)
LOAD_LOG = Extract(
    "load_log",
    _columns_except(tables.LOAD_LOG, "first_error_line", "batch_id", "commit_no"),
)
LANDING_LINES = Extract(
    "landing_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "arrived_at": "timestamp",
    },
)
PROVIDER_UPDATES = Extract(
    "provider_updates",
    {
        "update_id": "bigint",
        **tables.STG_PRESCRIBERS.columns,
        "changed_at": "timestamp",
        "run_date": "date",
    },
)

ALL_EXTRACTS = (
    RAW_CLAIMS,
    CLAIM_HISTORY,
    PROVIDER_VERSIONS,
    DRUG_CATALOG,
    DQ_LOG,
    LOAD_LOG,
    LANDING_LINES,
    PROVIDER_UPDATES,
)
