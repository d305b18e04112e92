"""Tests for loading CSV files from a landing folder. Malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from claimloom.functions.delimited import FileFormat
from claimloom.plans import load
from claimloom.queries.release import ENGINEER
from claimloom.sources.landing import LandingFolder, write_deliveries
from claimloom.tables import LOAD_LOG, LOAD_REJECTS, RAW_CLAIMS
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    configured,
    make_csv_line,
    write_landing_csv,
    create_df,
    collect_sorted_rows,
)

LOAD_REPORT_COLUMNS = (
    "file_name",
    "status",
    "row_parsed",
    "row_count",
    "error_count",
    "first_error_line",
)

SEMICOLON_FORMAT = FileFormat("semicolons", ";")


@pytest.fixture
def folder(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, str(tmp_path / "landing"))


def test_every_line_is_loaded_or_rejected_with_its_reason(warehouse, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    short_line = make_csv_line()[:-1]
    long_line = make_csv_line() + ","
    bad_quote_line = make_csv_line(brnd_name='"Zor"vax')
    write_landing_csv(
        landing_dir,
        "mixed.csv",
        make_csv_line(brnd_name='"Zor, vax"'),
        short_line,
        "",
        bad_quote_line,
        long_line,
    )
    write_landing_csv(
        landing_dir,
        "2026/windows é.csv",
        make_csv_line(brnd_name="NULL"),
        header="",
        end="\r\n",
    )
    write_landing_csv(landing_dir, "header only.csv")
    write_landing_csv(landing_dir, "semicolons.csv", make_csv_line().replace(",", ";"))
    (landing_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{make_csv_line()}".encode())
    )

    with warehouse.transaction() as tx:
        load.reload_folder(tx, folder)

    assert_same_rows(
        warehouse.read(RAW_CLAIMS).select("file_name", "brnd_name", "ge65_tot_benes"),
        [
            ("mixed.csv", "Zor, vax", None),
            ("2026/windows é.csv", None, None),
            ("packed.csv.gz", "Zorvax", None),
        ],
    )
    assert_same_rows(
        warehouse.read(LOAD_REJECTS, ENGINEER).drop("loaded_at"),
        [
            ("mixed.csv", 3, short_line, "too_few_fields", 21),
            ("mixed.csv", 4, "", "too_few_fields", 1),
            ("mixed.csv", 5, bad_quote_line, "bad_quote", None),
            ("mixed.csv", 6, long_line, "too_many_fields", 23),
            (
                "semicolons.csv",
                2,
                make_csv_line().replace(",", ";"),
                "too_few_fields",
                1,
            ),
        ],
    )
    assert_same_rows(
        warehouse.read(LOAD_LOG).select(*LOAD_REPORT_COLUMNS),
        [
            ("mixed.csv", "PARTIALLY_LOADED", 5, 1, 4, 3),
            ("2026/windows é.csv", "LOADED", 1, 1, 0, None),
            ("header only.csv", "LOADED", 0, 0, 0, None),
            ("semicolons.csv", "LOAD_FAILED", 1, 0, 1, 2),
            ("packed.csv.gz", "LOADED", 1, 1, 0, None),
        ],
    )


def test_line_numbers_are_preserved_across_input_splits(
    spark, warehouse, folder, tmp_path
):
    lines = [
        f"bad {line_no}" if line_no % 97 == 0 else make_csv_line()
        for line_no in range(2, 1000)
    ]
    write_landing_csv(tmp_path / "landing", "large.csv", *lines)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "10000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "32",
    }
    with configured(spark, small_split_conf), warehouse.transaction() as tx:
        load_result = load.reload_folder(tx, folder)
    assert len(warehouse.read(RAW_CLAIMS).inputFiles()) > 5
    assert load_result.rows.count() == 988
    assert collect_sorted_rows(
        warehouse.read(LOAD_REJECTS, ENGINEER).select("line_no", "line")
    ) == [(line_no, f"bad {line_no}") for line_no in range(97, 1000, 97)]


def test_archived_lines_round_trip_through_landing_folder(
    spark, warehouse, folder, tmp_path
):
    rows = [
        (file_name, line_no, f' "{file_name}" \\ {line_no} ' if line_no % 5 else "")
        for file_name, line_count in {"huge.csv": 45, "_odd/../é %41+.csv": 3}.items()
        for line_no in range(1, line_count + 1)
    ]
    lines_df = create_df(spark, "file_name string, line_no bigint, line string", rows)
    write_deliveries(lines_df, str(tmp_path / "landing"), piece_lines=10)
    assert LandingFolder(spark, str(tmp_path / "landing")).files().count() == 6
    with warehouse.transaction() as tx:
        load.reload_folder(tx, folder)
    rejects_df = warehouse.read(LOAD_REJECTS, ENGINEER).select(*lines_df.columns)
    assert_same_rows(rejects_df, [row for row in rows if row[1] > 1])


def test_loads_only_new_and_failed_files_after_interrupted_load(
    warehouse, folder, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    write_landing_csv(landing_dir, "first [1].csv", make_csv_line())
    write_landing_csv(landing_dir, "repaired.csv", "not a record")
    load.load_new_files(warehouse, folder)
    write_landing_csv(landing_dir, "repaired.csv", make_csv_line(), make_csv_line())
    write_landing_csv(landing_dir, "second.csv", make_csv_line())

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(load.ingest, "load_log_entries", None)
        load.load_new_files(warehouse, folder)
    report_df = load.load_new_files(warehouse, folder)

    assert dict(collect_sorted_rows(report_df["file_name", "row_count"])) == {
        "repaired.csv": 2,
        "second.csv": 1,
    }
    version = warehouse.snapshot().version
    assert load.load_new_files(warehouse, folder).isEmpty()
    assert warehouse.snapshot().version == version
    assert warehouse.read(RAW_CLAIMS).count() == 4


def test_failed_file_is_reloaded_with_custom_delimiter(warehouse, folder, tmp_path):
    line = make_csv_line(brnd_name='"Zor,vax"', gnrc_name="null").replace(",", ";")
    write_landing_csv(tmp_path / "landing", "commas.csv", make_csv_line())
    write_landing_csv(tmp_path / "landing", "semicolons.csv", line, "a;b")
    load.load_new_files(warehouse, folder)
    report_df = load.load_new_files(
        warehouse, LandingFolder(folder.spark, folder.path, SEMICOLON_FORMAT)
    )

    assert collect_sorted_rows(report_df.select(*LOAD_REPORT_COLUMNS)) == [
        ("semicolons.csv", "PARTIALLY_LOADED", 2, 1, 1, 3)
    ]
    assert_same_rows(
        warehouse.read(RAW_CLAIMS).select("brnd_name", "gnrc_name"),
        [("Zorvax", "Zorvastatin"), ("Zor;vax", None)],
    )
    assert collect_sorted_rows(warehouse.read(LOAD_REJECTS).select("field_count")) == [
        (2,)
    ]


def test_retry_replaces_rejects_only_for_retried_file(warehouse, folder, tmp_path):
    write_landing_csv(tmp_path / "landing", "partial.csv", make_csv_line(), "short")
    write_landing_csv(tmp_path / "landing", "failed.csv", "a;b", "c;d")
    for _ in range(2):
        load.load_new_files(warehouse, folder)
        rejects_df = warehouse.read(LOAD_REJECTS).select("file_name", "line_no")
        assert collect_sorted_rows(rejects_df) == [
            ("failed.csv", 2),
            ("failed.csv", 3),
            ("partial.csv", 3),
        ]


def test_loads_late_arriving_file_with_same_name_as_in_previous_release(
    spark, warehouse, tmp_path
):
    old_folder, new_folder = (
        LandingFolder(spark, str(tmp_path / year)) for year in ("2025", "2026")
    )
    write_landing_csv(tmp_path / "2025", "part2.csv", make_csv_line())
    load.load_new_files(warehouse, old_folder)
    write_landing_csv(tmp_path / "2026", "part1.csv", make_csv_line())
    with warehouse.transaction() as tx:
        load.reload_folder(tx, new_folder)
    write_landing_csv(tmp_path / "2026", "part2.csv", make_csv_line())
    load.load_new_files(warehouse, new_folder)
    loaded_df = warehouse.read(RAW_CLAIMS).select("file_name")
    assert collect_sorted_rows(loaded_df) == [("part1.csv",), ("part2.csv",)]


def test_hidden_files_are_logged_as_skipped_once(warehouse, folder, tmp_path):
    hidden_paths = [".early.csv", "_late.csv", "_old", "june/_part.csv"]
    for name in (
        ".early.csv",
        "_late.csv",
        "_old/_a.csv",
        "june/_part.csv",
        "_SUCCESS",
        "a.csv",
    ):
        write_landing_csv(tmp_path / "landing", name, make_csv_line())
    report_df = load.load_new_files(warehouse, folder).select("status", "file_name")
    assert collect_sorted_rows(report_df) == [
        ("LOADED", "a.csv"),
        *(("SKIPPED", name) for name in hidden_paths),
    ]
    assert load.load_new_files(warehouse, folder).isEmpty()


def test_files_load_in_batches_within_single_commit(
    warehouse, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(load, "_FILES_AT_ONCE", 2)
    for i in range(3):
        write_landing_csv(tmp_path / "landing", f"{i}.csv", make_csv_line())
    assert load.load_new_files(warehouse, folder).count() == 3
    assert (warehouse.read(RAW_CLAIMS).count(), warehouse.snapshot().version) == (3, 1)


@pytest.mark.parametrize("header_lines", [0, 2])
def test_file_format_sets_header_lines_and_null_markers(
    spark, warehouse, tmp_path, header_lines
):
    lines = [make_csv_line(brnd_name='"-"', gnrc_name="NULL")] * 299 + ["broken"]
    write_landing_csv(tmp_path / "landing", "large.csv", *lines[1:], header=lines[0])
    file_format = FileFormat("dashes", header_lines=header_lines, null_words=["-"])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        load.load_new_files(
            warehouse, LandingFolder(spark, str(tmp_path / "landing"), file_format)
        )
    loaded_df = warehouse.read(RAW_CLAIMS).select(
        "brnd_name", "gnrc_name", "ge65_tot_benes"
    )
    assert collect_sorted_rows(loaded_df) == [(None, "NULL", "")] * (299 - header_lines)
    assert collect_sorted_rows(warehouse.read(LOAD_REJECTS).select("line_no")) == [
        (300,)
    ]
