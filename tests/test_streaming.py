"""Tests for stream recovery after a failure between the warehouse and Spark checkpoint commits."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimloom import tables
from claimloom.plans import jobs
from claimloom.queries.release import get_release_settings
from claimloom.sources.extracts import LOAD_LOG, PROVIDER_UPDATES, RAW_CLAIMS, Extract
from claimloom.sources.landing import LandingFolder
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import claims, monitoring, providers
from tests.support import (
    create_arrow_table,
    make_csv_line,
    write_landing_csv,
    make_raw_row,
    collect_sorted_rows,
    utc,
)


class FlakyWarehouse(Warehouse):
    """A warehouse that raises once, right after a commit, when ``fail_after_commit`` is set."""

    fail_after_commit = False

    @contextmanager
    def transaction(self):
        with super().transaction() as tx:
            yield tx
        if self.fail_after_commit:
            self.fail_after_commit = False
            raise ConnectionError("lost after the commit")


class ParquetStreamSource:
    """A streaming source backed by a folder of Parquet files."""

    def __init__(self, spark, base_dir: Path, extract: Extract):
        self.folder = base_dir / extract.name
        self.extract = extract
        self.folder.mkdir()
        self.stream = spark.readStream.schema(extract.ddl).parquet(str(self.folder))

    def send(self, *rows) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(self.extract.ddl, rows), self.folder / file_name
        )


@pytest.fixture
def warehouse(spark, tmp_path) -> FlakyWarehouse:
    return FlakyWarehouse(spark, str(tmp_path / "warehouse"))


def run_stream_to_completion(writer) -> None:
    writer.start().awaitTermination()


def assert_fails_after_commit(warehouse: FlakyWarehouse, writer) -> None:
    warehouse.fail_after_commit = True
    with pytest.raises(StreamingQueryException, match="lost after the commit"):
        run_stream_to_completion(writer)


def watch_landing_folder(warehouse: Warehouse, tmp_path: Path, **options):
    landing = LandingFolder(warehouse.spark, str(tmp_path / "landing"))
    staging_hook = jobs.get_post_load_hook("stage", get_release_settings(warehouse))
    return claims.watch_folder(warehouse, landing, staging_hook, **options)


def update(update_id: int, state: str, day: int, run_month: int, npi: int = 1) -> tuple:
    changed_at = utc(2026, 7, day)
    run_date = date(2026, run_month, 1)
    return (
        update_id,
        npi,
        "Quill",
        None,
        None,
        state,
        "Cardiology",
        changed_at,
        run_date,
    )


def test_replayed_file_is_loaded_exactly_once(spark, warehouse, tmp_path):
    write_landing_csv(
        tmp_path / "landing", "a.csv", make_csv_line(), make_csv_line(), "a broken line"
    )
    assert_fails_after_commit(warehouse, watch_landing_folder(warehouse, tmp_path))
    write_landing_csv(tmp_path / "landing", "b.csv", make_csv_line())
    run_stream_to_completion(watch_landing_folder(warehouse, tmp_path))
    version = warehouse.snapshot().version
    run_stream_to_completion(watch_landing_folder(warehouse, tmp_path))

    assert warehouse.snapshot().version == version
    for table in (tables.RAW_CLAIMS, tables.STG_CLAIMS):
        counts_df = warehouse.read(table).groupBy("file_name").count()
        assert collect_sorted_rows(counts_df) == [("a.csv", 2), ("b.csv", 1)]
    assert warehouse.read(tables.LOAD_REJECTS).count() == 1
    assert warehouse.read(tables.DQ_RESULTS).count() == 2 * 3


def test_stream_compacts_appends_and_cleans_up_scratch_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimloom.sources.warehouse._FOLDERS_PER_MERGE", 2)
    for file_name in ("a.csv", "b.csv"):
        write_landing_csv(
            tmp_path / "landing", file_name, make_csv_line(), "a broken line"
        )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    run_stream_to_completion(
        watch_landing_folder(warehouse, tmp_path, max_files_per_batch=1)
    )

    assert set(scratch_dir.iterdir()) == paths_before
    for table in (
        tables.RAW_CLAIMS,
        tables.STG_CLAIMS,
        tables.LOAD_REJECTS,
        tables.LOAD_LOG,
    ):
        df = warehouse.read(table)
        assert collect_sorted_rows(df.select("file_name")) == [("a.csv",), ("b.csv",)]
        assert len(df.inputFiles()) == 1


def test_replayed_batch_is_checked_and_logged_exactly_once(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, RAW_CLAIMS)
    source.send(make_raw_row(), make_raw_row(prscrbr_npi=None))
    assert_fails_after_commit(
        warehouse, monitoring.check_files(warehouse, source.stream)
    )
    source.send(make_raw_row())
    run_stream_to_completion(monitoring.check_files(warehouse, source.stream))

    results_df = warehouse.read(tables.DQ_FILE_RESULTS).filter(
        "check_name = 'null_npi_rate'"
    )
    counts_df = results_df.select("batch_id", "records_checked", "records_failed")
    assert collect_sorted_rows(counts_df) == [(0, 2, 1), (1, 3, 1)]


def test_multi_run_batch_resumes_after_last_committed_run(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, PROVIDER_UPDATES)
    source.send(update(1, "NY", 5, 8), update(2, "CA", 9, 10))
    assert_fails_after_commit(warehouse, providers.merge_runs(warehouse, source.stream))
    assert warehouse.read(tables.DIM_PROVIDER).count() == 1
    run_stream_to_completion(providers.merge_runs(warehouse, source.stream))
    versions_df = warehouse.read(tables.DIM_PROVIDER).select(
        "provider_key", "state", "is_current"
    )
    assert collect_sorted_rows(versions_df) == [(1, "NY", False), (2, "CA", True)]
    assert not warehouse.snapshot().has(tables.LATE_UPDATES)


def test_late_updates_are_quarantined_exactly_once(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, PROVIDER_UPDATES)
    source.send(update(1, "NY", 5, 9))
    run_stream_to_completion(providers.merge_runs(warehouse, source.stream))
    source.send(
        update(2, "CA", 5, 9, npi=2), update(3, "TX", 7, 8), update(4, "WA", 9, 10)
    )
    assert_fails_after_commit(warehouse, providers.merge_runs(warehouse, source.stream))
    run_stream_to_completion(providers.merge_runs(warehouse, source.stream))

    assert collect_sorted_rows(
        warehouse.read(tables.LATE_UPDATES).select("update_id")
    ) == [(2,), (3,)]
    assert collect_sorted_rows(warehouse.read(tables.DIM_PROVIDER).select("state")) == [
        ("NY",),
        ("WA",),
    ]


def test_upsert_writes_only_rows_in_current_batch(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, PROVIDER_UPDATES)
    for batch_size, day in ((1000, 1), (60, 2)):
        snapshot_before = warehouse.snapshot()
        source.send(*(update(npi, f"S{day}", day, 8, npi) for npi in range(batch_size)))
        run_stream_to_completion(providers.upsert_latest(warehouse, source.stream))
        assert (
            warehouse.snapshot()
            .written_since(snapshot_before, tables.PROVIDER_LATEST)
            .count()
            == batch_size
        )
    state_counts_df = warehouse.read(tables.PROVIDER_LATEST).groupBy("state").count()
    assert collect_sorted_rows(state_counts_df) == [("S1", 940), ("S2", 60)]


def test_log_entries_are_deduplicated_across_batches_without_streaming_state(
    spark, warehouse, tmp_path
):
    entry = ("a.csv", "raw_claims", "LOADED", 5, None, None, utc(2026, 7, 1, 1))
    source = ParquetStreamSource(spark, tmp_path, LOAD_LOG)
    source.send(entry, entry)
    assert_fails_after_commit(
        warehouse, monitoring.load_windows(warehouse, source.stream)
    )
    source.send(entry, ("b.csv", *entry[1:]))
    run_stream_to_completion(monitoring.load_windows(warehouse, source.stream))

    expected_windows = [
        (utc(2026, 7, 1, hour), "raw_claims", 2, 0, 10, 0) for hour in (0, 1)
    ]
    assert collect_sorted_rows(warehouse.read(tables.LOAD_WINDOWS)) == expected_windows
    assert not list(Path(warehouse.root.path).glob("_streams/*/state"))


def test_stale_update_does_not_overwrite_newer_record(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, PROVIDER_UPDATES)
    for row in (update(1, "CA", 9, 8), update(2, "NY", 5, 9)):
        source.send(row)
        run_stream_to_completion(providers.upsert_latest(warehouse, source.stream))
    assert collect_sorted_rows(
        warehouse.read(tables.PROVIDER_LATEST).select("npi", "state")
    ) == [(1, "CA")]


def test_stream_fails_when_checkpoint_is_behind_warehouse(spark, warehouse, tmp_path):
    with warehouse.transaction() as tx:
        tx.record_progress(tables.LIVE_TOTALS.name, 5)
    source = ParquetStreamSource(spark, tmp_path, RAW_CLAIMS)
    source.send(make_raw_row())
    with pytest.raises(StreamingQueryException, match="restore the checkpoint"):
        run_stream_to_completion(claims.running_totals(warehouse, source.stream))
