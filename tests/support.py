"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.extracts import ALL_EXTRACTS, Extract
from claimloom.tables import RAW_CLAIMS, RELEASE_COLUMNS, Table

CSV_HEADER = ",".join(RELEASE_COLUMNS)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A valid release row. The prescriber and the drug are fictional.
VALID_ROW = {
    "prscrbr_npi": "3000000001",
    "prscrbr_last_org_name": "Quill",
    "prscrbr_first_name": "Ada",
    "prscrbr_city": "Elmford",
    "prscrbr_state_abrvtn": "NY",
    "prscrbr_type": "Cardiology",
    "brnd_name": "Zorvax",
    "gnrc_name": "Zorvastatin",
    "tot_clms": "20",
    "tot_30day_fills": "21.5",
    "tot_day_suply": "600",
    "tot_drug_cst": "100.25",
    "tot_benes": "12",
}


def data_dir(name: str) -> str:
    """Return the directory of the named shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def create_arrow_table(ddl: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from Spark DDL and tuples or mappings. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_extract(
    directory: Path, extract: Extract, rows: Iterable[tuple | Mapping]
) -> None:
    pq.write_table(create_arrow_table(extract.ddl, rows), extract.path(directory))


def make_raw_row(**overrides) -> dict:
    return {
        **VALID_ROW,
        "file_name": "a.csv",
        "loaded_at": utc(2026, 6, 29),
        **overrides,
    }


def create_raw_claims_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, RAW_CLAIMS.ddl, rows)


def make_csv_line(**overrides: str) -> str:
    """Build a CSV data line without quoting or escaping its fields."""
    fields = {**VALID_ROW, **overrides}
    return ",".join(fields.get(name, "") for name in RELEASE_COLUMNS)


def write_landing_csv(
    landing_dir: Path,
    file_name: str,
    *lines: str,
    header: str = CSV_HEADER,
    end: str = "\n",
) -> None:
    """Write a CSV file to a landing directory."""
    path = landing_dir / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in (header, *lines)).encode())


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows null-safely, comparing floats last so that rounding error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, 0.0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, tolerating float error from summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return actual == expected


def connect_duckdb(extracts_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``extracts_dir``."""
    connection = duckdb.connect()
    for extract in ALL_EXTRACTS:
        connection.read_parquet(extract.path(extracts_dir)).create_view(extract.name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, extracts_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` in DuckDB."""
    with connect_duckdb(extracts_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, collect_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, table: Table) -> int:
    """Execute ``df`` and count the rows output by scans of ``table``. Reused scans count once."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if "Scan" in node.nodeName() and f"/{table.name}/" in node.toString():
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(
            sum_scan_rows(children.apply(index)) for index in range(children.size())
        )

    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
