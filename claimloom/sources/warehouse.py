"""Parquet tables with atomic multi-table transactions.

Every write goes to a new folder, ``<root>/<layer>/<table>/write_id=<random>``. A small versioned
manifest in ``<root>/_commits`` lists each table's folders and column masks, along with streaming
progress. Readers use the latest manifest, so a transaction is invisible until its manifest is
published. Data files are immutable.

A warehouse supports one writer at a time. The job scheduler must enforce this.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.masking import NAME_MASK, MaskingPolicy
from claimloom.session import clone_session
from claimloom.sources import layout
from claimloom.sources.files import Location, OwnedFolder
from claimloom.tables import ALL_TABLES, Table

log = logging.getLogger(__name__)

# Callbacks invoked after every commit that this process makes to any warehouse.
COMMIT_LISTENERS: set[Callable[[Warehouse], None]] = set()

# Once a compaction level has this many folders, they are merged into one at the next level.
_FOLDERS_PER_MERGE = 8

# Only the DataSource V2 Parquet reader can push aggregates down to file footers.
_AGGREGATE_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class Warehouse:
    """The tables under one root folder. An empty or missing folder is an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._commits = self.root / "_commits"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, which defaults to the latest commit."""
        if version is None:
            version = self._newest_version()
        entries = json.loads(self._manifest(version).read_text()) if version else {}
        return Snapshot(self, version, entries)

    def read(self, table: Table, role: str | None = None) -> DataFrame:
        """Read the committed table with column masks applied for ``role``."""
        return self.snapshot().read_as(table, role)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes on exit, or roll them all back if it raises."""
        base = self.snapshot()
        transaction = Transaction(base)
        try:
            yield transaction
        except BaseException:
            transaction.discard()
            raise
        if transaction.entries != base.entries:
            # Do not roll back on an error here: the manifest may already have been published.
            self._manifest(base.version + 1).publish_text(
                json.dumps(transaction.entries, indent=1)
            )
            log.info("committed version %d of %s", base.version + 1, self.root.path)
            for listener in tuple(COMMIT_LISTENERS):
                listener(self)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so skip listing."""
        version, step = 0, 1
        while self._manifest(version + step).exists():
            version, step = version + step, step * 2
        while step := step // 2:
            if self._manifest(version + step).exists():
                version += step
        return version

    def _manifest(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"


class Snapshot:
    """A consistent view of all tables at one version."""

    def __init__(self, warehouse: Warehouse, version: int, entries: dict[str, Any]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.entries = entries

    def has(self, table: Table) -> bool:
        return self._get("table", table.name) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the table unmasked. Intended for jobs; use :meth:`read_as` for user queries."""
        if not self.has(table):
            raise TableNotFoundError(
                f"{self.warehouse.root.path} holds no table {table.name}"
            )
        return self.read_or_empty(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return table.resolve(self._scan(table, self._folders(table)))

    def read_as(self, table: Table, role: str | None) -> DataFrame:
        """Read the table with all bound column masks applied for ``role``.

        Name columns without a bound mask get the default one to prevent accidental exposure.
        """
        bound_masks = self._get("masks", table.name) or {}
        masks = dict.fromkeys(table.name_columns, NAME_MASK)
        masks |= {column: MaskingPolicy(**mask) for column, mask in bound_masks.items()}
        return self.read(table).withColumns(
            {
                column: mask.seen_by(role, F.col(column))
                for column, mask in masks.items()
            }
        )

    def for_counting(self) -> Snapshot:
        """Return a copy with aggregate pushdown, so full-table counts read only file footers."""
        session = clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONFIG)
        return Snapshot(
            Warehouse(session, self.warehouse.root.path), self.version, self.entries
        )

    def split_by_write(self, table: Table) -> list[Snapshot]:
        """Return one snapshot per write to the table, oldest first, with its remaining folders.

        A write's scan is identical across commits that do not modify that write.
        """
        folders_by_write: dict[str, dict[str, str | None]] = {}
        for folder, partition in self._folders(table).items():
            folders_by_write.setdefault(folder.removesuffix(f"/{partition}"), {})[
                folder
            ] = partition
        # A merge-on-read table is only correct when all of its writes are read together.
        if table.combine or not folders_by_write:
            return [self]
        return [
            Snapshot(
                self.warehouse,
                self.version,
                self.entries | {f"table/{table.name}": folders},
            )
            for folders in folders_by_write.values()
        ]

    def written_since(self, base: Snapshot, table: Table) -> DataFrame:
        """Return the stored rows that were appended or rewritten after the ``base`` snapshot."""
        base_folders = base._folders(table)
        folders = self._folders(table)
        return self._scan(
            table, {name: folders[name] for name in folders if name not in base_folders}
        )

    def state_of(self, table: Table) -> Any:
        """Return a value that matches across snapshots only if the table's data and masks do."""
        return self._get("table", table.name), self._get("masks", table.name)

    def progress(self, name: str) -> Any:
        """Return the progress value last recorded under ``name``, or None."""
        return self._get("progress", name)

    def _get(self, kind: str, name: str) -> Any:
        return self.entries.get(f"{kind}/{name}")

    def _folders(self, table: Table) -> dict[str, str | None]:
        """Map each of the table's folders to its partition, or None if not a single partition."""
        return self._get("table", table.name) or {}

    def _home(self, table: Table) -> str:
        return f"{self.warehouse.root.path}/{table.layer}/{table.name}"

    def _scan(self, table: Table, folders: dict[str, str | None]) -> DataFrame:
        base_path = self._home(table)
        unpartitioned_paths, partitioned_paths = [], []
        for folder, partition in folders.items():
            path = folder if _is_external(folder) else f"{base_path}/{folder}"
            (unpartitioned_paths if partition is None else partitioned_paths).append(
                path
            )
        scans = []
        if unpartitioned_paths:
            scans.append(
                self.spark.read.schema(table.ddl).parquet(*unpartitioned_paths)
            )
        if partitioned_paths:
            reader = self.spark.read.schema(f"{table.ddl}, write_id string")
            scans.append(
                reader.option("basePath", base_path).parquet(*partitioned_paths)
            )
        if not scans:
            null_columns = dict.fromkeys(table.columns, F.lit(None))
            return table.conform(self.spark.range(0).withColumns(null_columns)).limit(0)
        return reduce(
            DataFrame.unionByName, (scan.select(*table.columns) for scan in scans)
        )


class Transaction(Snapshot):
    """A snapshot plus this job's own uncommitted changes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.version, dict(base.entries))
        self._written: list[OwnedFolder] = []

    def replace(
        self, table: Table, df: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite the table with ``df``. ``expected_rows`` sizes a clustered table's files."""
        self._set(
            "table",
            table.name,
            self._write(table, _apply_table_layout(table, df, expected_rows)),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the appended rows, read back from storage."""
        new_folders = self._write(
            table, _apply_table_layout(table, df), _compaction_prefix(0)
        )
        self._add(table, new_folders)
        return self._scan(table, new_folders)

    def append_accepted(self, table: Table, df: DataFrame) -> DataFrame:
        """Append the rows where ``accepted`` is true and return all rows, read back from storage.

        ``df`` is computed once and partitioned by ``accepted``. The accepted partition is added to
        the table without a rewrite, and the few rejected rows can be read without scanning it.
        """
        folder = self._new_folder(table, _compaction_prefix(0))
        df.write.partitionBy("accepted").parquet(folder.path)
        accepted_partition = "accepted=true"
        (folder / accepted_partition).make_folder()
        self._add(table, {f"{folder.name}/{accepted_partition}": None})
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def replace_partitions(
        self,
        table: Table,
        partition_values: Iterable[int | bool],
        df: DataFrame,
        *,
        laid_out: bool = False,
    ) -> None:
        """Drop the given partitions and add ``df``, leaving other partitions' files untouched.

        Set ``laid_out`` to skip clustering when ``df`` is already clustered.
        """
        folders = self._folders(table)
        if None in folders.values():
            raise ValueError(
                f"{table.name} has files that are not partitioned; rewrite it first"
            )
        dropped_partitions = {
            f"{table.partition_by}={str(value).lower()}" for value in partition_values
        }
        retained_folders = {
            folder: part
            for folder, part in folders.items()
            if part not in dropped_partitions
        }
        new_folders = self._write(
            table, df if laid_out else _apply_table_layout(table, df)
        )
        self._set("table", table.name, retained_folders | new_folders)

    def merge_appends(self) -> None:
        """Run tiered compaction on appended folders, without rewriting whole tables.

        After ``n`` appends, a table has ``O(log n)`` folders and each row has been rewritten
        ``O(log n)`` times.
        """
        for table in ALL_TABLES:
            for level in count():
                folders, prefix = self._folders(table), _compaction_prefix(level)
                level_folders = {
                    name: part
                    for name, part in folders.items()
                    if name.startswith(prefix)
                }
                if len(level_folders) < _FOLDERS_PER_MERGE:
                    break
                compacted_df = _packed(
                    table, table.resolve(self._scan(table, level_folders))
                )
                retained_folders = {
                    name: part
                    for name, part in folders.items()
                    if name not in level_folders
                }
                compacted_folders = self._write(
                    table, compacted_df, _compaction_prefix(level + 1)
                )
                self._set("table", table.name, retained_folders | compacted_folders)

    def rewrite(self, table: Table) -> None:
        """Rewrite the table in its configured layout, compacting small files left by appends."""
        self._set(
            "table", table.name, self._write(table, _packed(table, self.read(table)))
        )

    def attach(self, table: Table, path: str) -> None:
        """Add existing Parquet files to the table without copying them. They must not change."""
        self._add(table, {Location(self.spark, path).qualified(): None})

    def truncate(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._set("table", table.name, {})

    def drop(self, table: Table) -> None:
        """Drop the table from the manifest. Earlier snapshots can still read its files."""
        self._set("table", table.name, None)

    def bind_mask(self, table: Table, column: str, mask: MaskingPolicy) -> None:
        """Bind a masking policy to a column. The binding persists across table rebuilds."""
        if table.columns.get(column) != "string":
            raise ValueError(f"{table.name} has no text column {column}")
        bound_masks = self._get("masks", table.name) or {}
        self._set("masks", table.name, bound_masks | {column: asdict(mask)})

    def record_progress(self, name: str, value: Any) -> None:
        """Record a small JSON value to commit atomically with the tables it describes."""
        self._set("progress", name, value)

    def discard(self) -> None:
        """Roll back by deleting the folders that this transaction wrote."""
        for folder in self._written:
            folder.remove()
        log.warning(
            "rolled back; nothing was committed to %s", self.warehouse.root.path
        )

    def _set(self, kind: str, name: str, value: Any) -> None:
        self.entries[f"{kind}/{name}"] = value

    def _add(self, table: Table, folders: dict[str, str | None]) -> None:
        self._set("table", table.name, self._folders(table) | folders)

    def _new_folder(self, table: Table, prefix: str) -> OwnedFolder:
        folder = Location(self.spark, self._home(table)).new_folder(prefix)
        self._written.append(folder)
        return folder

    def _write(
        self, table: Table, df: DataFrame, prefix: str = "write_id="
    ) -> dict[str, str | None]:
        folder = self._new_folder(table, prefix)
        writer = table.conform(df).write.partitionBy(*table.partition_columns)
        options = layout.CLUSTERED_WRITE_OPTIONS if table.cluster_by else {}
        writer.options(**options).parquet(folder.path)
        if not table.partition_by:
            return {folder.name: None}
        return {
            f"{folder.name}/{part}": part
            for part in folder.names(f"{table.partition_by}=*")
        }


def _apply_table_layout(
    table: Table, df: DataFrame, expected_rows: int | None = None
) -> DataFrame:
    if not table.cluster_by:
        return df
    return layout.cluster_by_range(
        table.conform(df), table.sort_columns, table.split_by, expected_rows
    )


def _packed(table: Table, stored_df: DataFrame) -> DataFrame:
    """Repartition stored rows to match the table's layout and produce well-sized files."""
    if table.cluster_by:
        return _apply_table_layout(table, stored_df, stored_df.count())
    return stored_df.hint("rebalance", *table.partition_columns)


def _compaction_prefix(level: int) -> str:
    """Return the folder name prefix for appended rows at the given compaction level."""
    return f"write_id=appended{level}-"


def _is_external(folder: str) -> bool:
    """Return whether a manifest folder is a full URI rather than a table-relative path."""
    return ":/" in folder
