"""Ingest delivered CSV files into the raw layer. Every file is loaded, rejected or reported."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import utc_now
from claimloom.functions.delimited import RELEASE_CSV, FileFormat
from claimloom.operators import ingest
from claimloom.operators.joins import lookup
from claimloom.operators.ordering import summed_per_key
from claimloom.session import run_concurrently
from claimloom.sources.landing import LandingFolder
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize
from claimloom.sources.warehouse import Snapshot, Transaction, Warehouse
from claimloom.tables import (
    LOAD_LOG,
    LOAD_REJECTS,
    QUARANTINED_CLAIMS,
    RAW_CLAIMS,
    STG_CLAIMS,
    Table,
)

# Tables in which every row records its source file.
FILE_LINEAGE_TABLES = (RAW_CLAIMS, LOAD_REJECTS, STG_CLAIMS, QUARANTINED_CLAIMS)

# Progress key for the commit number of the raw table's last full reload.
_RELEASE_START_KEY = "release_start"

# Approximate limit on the file names or paths held in driver memory at once.
_FILES_AT_ONCE = 20_000


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the new raw ``rows`` and a ``report`` with one log entry per file."""

    rows: DataFrame
    report: DataFrame

    def __add__(self, other: LoadResult) -> LoadResult:
        return LoadResult(
            self.rows.unionByName(other.rows), self.report.unionByName(other.report)
        )


# Callback invoked with a load's new raw rows, in the same transaction.
PostLoadHook = Callable[[Transaction, DataFrame], object]


def load_lines(
    tx: Transaction,
    lines: DataFrame,
    file_format: FileFormat = RELEASE_CSV,
    batch_id: int | None = None,
) -> LoadResult:
    """Append valid lines to the raw table and invalid ones to the rejects table, and log each file.

    The text is read and parsed once; rejects and counts are derived from the written columns.
    """
    loaded_at = utc_now()
    parsed = ingest.parse_lines(lines, file_format).withColumn(
        "loaded_at", F.lit(loaded_at)
    )
    written = tx.append_accepted(RAW_CLAIMS, parsed)
    line_counts = materialize(ingest.count_lines_by_segment(written))
    rejects = ingest.get_rejected_lines(written, line_counts, file_format.delimiter)
    _delete_previous_rejects(tx, line_counts, streamed=batch_id is not None)
    _, report = run_concurrently(
        tx.spark,
        lambda: tx.append(
            LOAD_REJECTS, rejects.withColumn("loaded_at", F.lit(loaded_at))
        ),
        lambda: append_load_log(
            tx, ingest.load_log_entries(line_counts, loaded_at, batch_id)
        ),
    )
    return LoadResult(ingest.get_accepted_rows(written), report)


def reload_folder(tx: Transaction, landing: LandingFolder) -> LoadResult:
    """Start a new release by fully reloading the raw table from the landing folder.

    The previous release's rejected and staged rows are dropped too. Earlier load log entries are
    retained, but no longer determine which files count as loaded.
    """
    for table in FILE_LINEAGE_TABLES:
        tx.drop(table)
    tx.record_progress(_RELEASE_START_KEY, tx.version + 1)
    result = load_lines(tx, landing.lines(), landing.file_format)
    return sum(log_hidden_files(tx, landing), result)


def load_new_files(
    warehouse: Warehouse, landing: LandingFolder, then: PostLoadHook | None = None
) -> DataFrame:
    """Incrementally load the files that are new to this release, and return their log entries.

    Previously loaded files are never opened. Rows, log entries and writes by the ``then`` hook
    commit atomically, so an interrupted run is safe to retry. A file with no parseable lines
    still counts as new, so it can be retried with another format.
    """
    with warehouse.transaction() as tx:
        pending_files = landing.files().join(
            get_loaded_files(tx), "file_name", "left_anti"
        )
        batches = map(landing.lines, _iter_path_batches(pending_files))
        results = [load_lines(tx, lines, landing.file_format) for lines in batches]
        if results and then:
            then(tx, reduce(LoadResult.__add__, results).rows)
        results += log_hidden_files(tx, landing)
        return (
            reduce(LoadResult.__add__, results).report
            if results
            else tx.read_or_empty(LOAD_LOG).limit(0)
        )


def get_loaded_files(snapshot: Snapshot) -> DataFrame:
    """Return the files currently loaded in the raw table, according to the load log."""
    return ingest.get_active_loads(_read_release_load_log(snapshot))


def get_active_files(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    """Return the ``files`` that have raw rows or are logged as loaded, with their ``row_count``."""
    raw_files = snapshot.read_or_empty(RAW_CLAIMS).select(
        "file_name", F.lit(1).alias("row_count")
    )
    logged_files = get_loaded_files(snapshot).select("file_name", F.lit(0))
    row_counts = summed_per_key(raw_files.union(logged_files), ["file_name"])
    return materialize(
        row_counts.join(files.select("file_name").distinct(), "file_name", "left_semi")
    )


def log_hidden_files(tx: Transaction, landing: LandingFolder) -> list[LoadResult]:
    """Log files that Spark skips because their names mark them as hidden, once per release."""
    names, results = landing.hidden_names(), []
    while batch := list(islice(names, _FILES_AT_ONCE)):
        logged_files = _read_release_load_log(tx).filter(
            F.col("status") == ingest.SKIPPED
        )
        new_files = create_literal_df(tx.spark, "file_name string", zip(batch)).join(
            logged_files, "file_name", "anti"
        )
        if not new_files.isEmpty():
            report = log_status(
                tx, new_files.withColumn("row_count", F.lit(0)), ingest.SKIPPED
            )
            results.append(LoadResult(tx.read_or_empty(RAW_CLAIMS).limit(0), report))
    return results


def append_load_log(tx: Transaction, entries: DataFrame) -> DataFrame:
    """Append entries to the load log with this commit's number, and return the written rows."""
    return tx.append(LOAD_LOG, entries.withColumn("commit_no", F.lit(tx.version + 1)))


def log_status(tx: Transaction, files: DataFrame, status: str) -> DataFrame:
    """Log a non-load status, such as skipped, for ``files`` (``file_name``, ``row_count``)."""
    defaults = {"table_name": RAW_CLAIMS.name, "status": status, "loaded_at": utc_now()}
    missing_cols = [name for name in LOAD_LOG.columns if name not in files.columns]
    return append_load_log(
        tx,
        files.withColumns({name: F.lit(defaults.get(name)) for name in missing_cols}),
    )


def remove_rows_of(tx: Transaction, table: Table, files: DataFrame) -> None:
    """Rewrite a table, if it exists, without the rows that came from ``files``."""
    if tx.has(table):
        file_names = files.select("file_name")
        tx.replace(
            table, lookup(tx.read(table), file_names, ["file_name"], "left_anti")
        )


def _read_release_load_log(snapshot: Snapshot) -> DataFrame:
    first_commit = snapshot.progress(_RELEASE_START_KEY) or 0
    return snapshot.read_or_empty(LOAD_LOG).filter(
        F.zeroifnull("commit_no") >= first_commit
    )


def _delete_previous_rejects(tx: Transaction, files: DataFrame, streamed: bool) -> None:
    """Delete the rejects left by previous attempts to load ``files``."""
    if not tx.has(LOAD_REJECTS):
        return
    attempts = _read_release_load_log(tx).filter(F.col("error_count") > 0)
    if streamed:
        # A stream never rereads input, so its entries are other parts of a delivery, not retries.
        attempts = attempts.filter(F.col("batch_id").isNull())
    retried_files = files.select("file_name").intersect(attempts.select("file_name"))
    if not retried_files.isEmpty():
        remove_rows_of(tx, LOAD_REJECTS, retried_files)


def _iter_path_batches(files: DataFrame) -> Iterator[list[str]]:
    """Yield the paths of ``files`` in bounded batches, keeping a delivery's part files together."""
    paths, previous_name = [], None
    for name, path in (
        files.select("file_name", "file_path").orderBy("file_name").toLocalIterator()
    ):
        if len(paths) >= _FILES_AT_ONCE and name != previous_name:
            yield paths
            paths = []
        paths.append(path)
        previous_name = name
    if paths:
        yield paths
