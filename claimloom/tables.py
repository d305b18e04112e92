"""Warehouse table definitions. Schemas are always declared, never inferred from data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from claimloom.functions.numbers import WIDE_AMOUNT
from claimloom.operators.ordering import latest_per_key, summed_per_key

# Columns that hold prescriber names, across all tables. A rejected line may also contain one.
_NAME_COLUMNS = (
    "provider_name",
    "last_name",
    "first_name",
    "prscrbr_last_org_name",
    "prscrbr_first_name",
    "line",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's location, schema and physical layout.

    ``partition_by`` is a non-null numeric or boolean column whose partitions can be overwritten
    individually. ``cluster_by`` lists the columns that every write sorts by, and ``split_by``
    lists the columns used to split a cluster that spans multiple files.

    Streams update a table by appending changes, so write cost is proportional to batch size.
    ``combine`` merges any subset of rows into one row per key, on read and during compaction.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def sort_columns(self) -> list[str]:
        return [*self.partition_columns, *self.cluster_by]

    @property
    def name_columns(self) -> list[str]:
        """The prescriber name (PII) columns, which only privileged roles may read."""
        return [name for name in self.columns if name in _NAME_COLUMNS]

    def resolve(self, stored_df: DataFrame) -> DataFrame:
        """Return the merge-on-read view of the stored rows, applying ``combine`` if it is set."""
        return self.conform(self.combine(stored_df)) if self.combine else stored_df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


# The fields of a release file, in file order.
RELEASE_COLUMNS = (
    "prscrbr_npi",
    "prscrbr_last_org_name",
    "prscrbr_first_name",
    "prscrbr_city",
    "prscrbr_state_abrvtn",
    "prscrbr_state_fips",
    "prscrbr_type",
    "prscrbr_type_src",
    "brnd_name",
    "gnrc_name",
    "tot_clms",
    "tot_30day_fills",
    "tot_day_suply",
    "tot_drug_cst",
    "tot_benes",
    "ge65_sprsn_flag",
    "ge65_tot_clms",
    "ge65_tot_30day_fills",
    "ge65_tot_drug_cst",
    "ge65_tot_day_suply",
    "ge65_bene_sprsn_flag",
    "ge65_tot_benes",
)

RAW_CLAIMS = Table(
    "raw",
    "raw_claims",
    {
        **dict.fromkeys(RELEASE_COLUMNS, "string"),
        "file_name": "string",
        "loaded_at": "timestamp",
    },
)

LOAD_REJECTS = Table(
    "raw",
    "load_rejects",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "reason": "string",
        "field_count": "int",
        "loaded_at": "timestamp",
    },
)

# batch_id is null unless a stream loaded the file. commit_no orders the entries regardless of
# clock skew, and is null in an imported log.
LOAD_LOG = Table(
    "raw",
    "load_log",
    {
        "file_name": "string",
        "table_name": "string",
        "status": "string",
        "row_count": "bigint",
        "row_parsed": "bigint",
        "error_count": "bigint",
        "first_error_line": "bigint",
        "loaded_at": "timestamp",
        "batch_id": "bigint",
        "commit_no": "bigint",
    },
)

STG_PRESCRIBERS = Table(
    "staging",
    "stg_prescribers",
    {
        "npi": "bigint",
        "last_name": "string",
        "first_name": "string",
        "city": "string",
        "state": "string",
        "specialty": "string",
    },
)

STG_CLAIMS = Table(
    "staging",
    "stg_drug_claims",
    {
        "npi": "bigint",
        "drug_name": "string",
        "generic_name": "string",
        "beneficiary_count": "bigint",
        "claim_count": "bigint",
        "total_30_day_fills": "double",
        "total_day_supply": "bigint",
        "total_drug_cost": "double",
        "file_name": "string",
    },
)

CORRECTED_CLAIMS = Table(
    "staging", "corrected_claims", {**STG_CLAIMS.columns, "rows_replaced": "bigint"}
)

QUARANTINED_CLAIMS = Table(
    "staging", "quarantined_claims", {**RAW_CLAIMS.columns, "reasons": "string"}
)

_PROVIDER_COLUMNS = {
    "npi": "bigint",
    "provider_name": "string",
    "specialty": "string",
    "state": "string",
}

DIM_PROVIDER_FLAT = Table("analytics", "dim_provider_flat", _PROVIDER_COLUMNS)

# An SCD2 merge only touches current rows, so expired versions are kept in a separate partition
# and never rewritten.
DIM_PROVIDER = Table(
    "analytics",
    "dim_provider",
    {
        "provider_key": "bigint",
        **_PROVIDER_COLUMNS,
        "effective_date": "date",
        "expiry_date": "date",
        "is_current": "boolean",
    },
    partition_by="is_current",
)

DIM_PROVIDER_COMPACT = Table(
    "analytics",
    "dim_provider_compact",
    {**DIM_PROVIDER.columns, "versions_merged": "bigint"},
)

PROVIDER_HISTORY = Table(
    "analytics",
    "provider_history",
    {
        **_PROVIDER_COLUMNS,
        "effective_date": "date",
        "expiry_date": "date",
        "is_current": "boolean",
    },
)

PROVIDER_LATEST = Table(
    "analytics",
    "provider_latest",
    {**_PROVIDER_COLUMNS, "changed_at": "timestamp", "update_id": "bigint"},
    combine=partial(latest_per_key, keys=["npi"], order=["changed_at", "update_id"]),
)

# Late-arriving updates, received after their run was merged.
LATE_UPDATES = Table(
    "staging", "late_provider_updates", {**PROVIDER_LATEST.columns, "run_date": "date"}
)

# Maps surrogate keys removed by a repair to their replacements; kept_key is null if there is none.
RETIRED_KEYS = Table(
    "analytics",
    "retired_provider_keys",
    {
        "retired_key": "bigint",
        "kept_key": "bigint",
        "npi": "bigint",
        "reason": "string",
    },
)

DIM_DRUG = Table(
    "analytics",
    "dim_drug",
    {
        "drug_key": "bigint",
        "drug_name": "string",
        "generic_name": "string",
        "is_generic": "string",
    },
)

# Reports filter by state and specialty. Co-locating a prescriber's rows in one file per cluster
# lets partial aggregation reduce the data shuffled for per-prescriber sums.
FCT_CLAIMS = Table(
    "analytics",
    "fct_claims",
    {
        "npi": "bigint",
        "drug_key": "bigint",
        "state": "string",
        "specialty": "string",
        "claim_count": "bigint",
        "beneficiary_count": "bigint",
        "total_drug_cost": "double",
        "total_day_supply": "bigint",
        "reporting_year": "int",
    },
    partition_by="reporting_year",
    cluster_by=("state", "specialty"),
    split_by=("npi",),
)

SPEND_SUMMARY = Table(
    "analytics",
    "spend_summary",
    {
        "reporting_year": "int",
        "grain": "string",
        "state": "string",
        "specialty": "string",
        "fact_rows": "bigint",
        "prescribers": "bigint",
        "total_claims": "bigint",
        "total_cost": "double",
    },
)

# Total cost is exact_cost + vast_cost; vast_cost is 0 unless an amount was extremely large.
LIVE_TOTALS = Table(
    "analytics",
    "live_totals",
    {
        "state": "string",
        "specialty": "string",
        "fact_rows": "bigint",
        "brand_claims": "bigint",
        "generic_claims": "bigint",
        "exact_cost": WIDE_AMOUNT,
        "vast_cost": "double",
    },
    combine=partial(summed_per_key, keys=["state", "specialty"]),
)

DQ_RESULTS = Table(
    "analytics",
    "dq_results",
    {
        "check_name": "string",
        "layer": "string",
        "records_checked": "bigint",
        "records_failed": "bigint",
        "failure_rate_pct": "decimal(5,2)",
        "status": "string",
        "checked_at": "timestamp",
    },
)

DQ_FILE_RESULTS = Table(
    "analytics",
    "dq_file_results",
    {"file_name": "string", **DQ_RESULTS.columns, "batch_id": "bigint"},
)

LIVE_SCORECARD = Table(
    "analytics",
    "live_scorecard",
    {**DQ_RESULTS.columns, "results_seen": "bigint", "last_pass_at": "timestamp"},
    combine=partial(latest_per_key, keys=["check_name"], order=["results_seen"]),
)

# Log entries already counted in the load windows, as a timestamp and a hash of the other columns.
COUNTED_LOADS = Table(
    "staging", "counted_loads", {"loaded_at": "timestamp", "digest": "binary"}
)

LOAD_WINDOWS = Table(
    "analytics",
    "load_windows",
    {
        "window_start": "timestamp",
        "table_name": "string",
        "attempts": "bigint",
        "failed_attempts": "bigint",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
    },
    combine=partial(summed_per_key, keys=["window_start", "table_name"]),
)

ALL_TABLES = (
    RAW_CLAIMS,
    LOAD_REJECTS,
    LOAD_LOG,
    STG_PRESCRIBERS,
    STG_CLAIMS,
    CORRECTED_CLAIMS,
    QUARANTINED_CLAIMS,
    DIM_PROVIDER_FLAT,
    DIM_PROVIDER,
    DIM_PROVIDER_COMPACT,
    PROVIDER_HISTORY,
    PROVIDER_LATEST,
    LATE_UPDATES,
    RETIRED_KEYS,
    DIM_DRUG,
    FCT_CLAIMS,
    SPEND_SUMMARY,
    LIVE_TOTALS,
    DQ_RESULTS,
    DQ_FILE_RESULTS,
    LIVE_SCORECARD,
    COUNTED_LOADS,
    LOAD_WINDOWS,
)
