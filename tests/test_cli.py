"""End-to-end tests that run jobs as a scheduler would: via the CLI, on a persistent warehouse."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pytest

from claimloom import tables
from claimloom.cli import main
from claimloom.functions.masking import NAME_MASK
from claimloom.operators import audits, history
from claimloom.plans import views
from claimloom.settings import Settings
from claimloom.sources.extracts import DQ_LOG, PROVIDER_UPDATES
from tests.support import (
    CSV_HEADER,
    configured,
    make_csv_line,
    write_landing_csv,
    collect_sorted_rows,
    utc,
    write_extract,
)


@pytest.fixture
def run(spark, warehouse):
    """Yield a CLI runner with the warehouse path set in the session configuration."""
    with configured(spark, {"spark.claimloom.warehouse": warehouse.root.path}):
        yield lambda *args: main([str(arg) for arg in args])


def test_loads_two_releases_end_to_end(spark, warehouse, run, tmp_path, capsys):
    write_landing_csv(tmp_path / "2025", "first.csv", make_csv_line(), "a broken line")
    assert run("build", tmp_path / "2025", "--run-date", "2025-07-01") == 0
    assert all(spark.catalog.tableExists(view.name) for view in views.ALL_VIEWS)

    state_change_line = make_csv_line(prscrbr_state_abrvtn="ca", tot_clms="30")
    refund_line = make_csv_line(
        prscrbr_state_abrvtn="CA", brnd_name="Aaxil", tot_drug_cst="-1"
    )
    write_landing_csv(tmp_path / "2026", "second.csv", state_change_line, refund_line)
    assert run("load", tmp_path / "2026", "--replace") == 0
    assert run("load-year", "--run-date", "2026-07-01", "--strict") == 0

    assert collect_sorted_rows(
        warehouse.read(tables.DIM_DRUG).select("drug_key", "drug_name")
    ) == [
        (1, "ZORVAX"),
        (2, "AAXIL"),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_PROVIDER).select("state", "effective_date")
    ) == [
        ("CA", date(2026, 7, 1)),
        ("NY", date(2025, 7, 1)),
    ]
    assert run("check", "--gate") == 1
    assert warehouse.read(tables.DQ_RESULTS).count() == 4 * 3

    query = f"SELECT provider_name, total_spend FROM {views.TOP_PRESCRIBERS.name}"
    capsys.readouterr()
    assert run("sql", query, "--role", "DATA_ENGINEER") == 0
    assert "Quill, Ada" in capsys.readouterr().out
    assert run("sql", query) == 0
    stdout = capsys.readouterr().out
    assert NAME_MASK.label in stdout and "199.5" in stdout and "Quill" not in stdout
    yoy_df = spark.table(views.YOY_DRUG_VOLUME.name).select(
        "drug_name", "yoy_pct_change"
    )
    assert collect_sorted_rows(yoy_df.dropna()) == [("ZORVAX", 50.0)]


def test_invalid_npi_fails_refresh_without_committing(warehouse, run, tmp_path, caplog):
    write_landing_csv(tmp_path / "landing", "sound.csv", make_csv_line())
    assert run("watch", tmp_path / "landing") == 0
    with caplog.at_level(logging.INFO, logger="claimloom"):
        assert run("refresh") == 0
    assert "step 'expire provider versions' started" in caplog.text
    assert "step 'log reconciliation' finished" in caplog.text

    assert run("check") == 0
    failed_df = warehouse.read(tables.DQ_RESULTS).filter("status = 'FAIL'")
    assert collect_sorted_rows(failed_df.select("check_name", "records_checked")) == [
        ("negative_drug_cost", 0)
    ]

    write_landing_csv(
        tmp_path / "landing", "unsound.csv", make_csv_line(prscrbr_npi="n/a")
    )
    assert run("load", tmp_path / "landing") == 0
    version = warehouse.snapshot().version
    assert run("refresh") == 1
    assert "step 'stage prescribers' failed" in caplog.text
    assert warehouse.snapshot().version == version
    assert warehouse.read(tables.STG_PRESCRIBERS).count() == 1

    assert run("load-year", "--quarantine") == 0
    quarantined_df = warehouse.read(tables.QUARANTINED_CLAIMS).select(
        "prscrbr_npi", "reasons"
    )
    assert collect_sorted_rows(quarantined_df) == [("n/a", "bad_npi")]
    assert collect_sorted_rows(
        warehouse.read(tables.STG_CLAIMS).select("claim_count")
    ) == [(20,)]
    assert collect_sorted_rows(
        warehouse.read(tables.FCT_CLAIMS).select("claim_count")
    ) == [(20,)]


def test_adopted_tables_can_be_rewritten(warehouse, run, odd_dir):
    assert run("adopt", odd_dir) == 0
    original_rows = collect_sorted_rows(warehouse.read(tables.FCT_CLAIMS))
    assert run("rewrite", tables.FCT_CLAIMS.name) == 0
    assert collect_sorted_rows(warehouse.read(tables.FCT_CLAIMS)) == original_rows


def test_repairs_resolve_audit_violations_and_are_idempotent(warehouse, run, odd_dir):
    assert run("adopt", odd_dir) == 0
    assert run("run", "repair-history", "infer-providers", "reset-checks") == 0

    fact_df = warehouse.read(tables.FCT_CLAIMS)
    drugs_df = warehouse.read(tables.DIM_DRUG)
    providers_df = warehouse.read(tables.DIM_PROVIDER)
    # Inactive prescribers are expected to have no current row.
    assert (
        history.find_integrity_violations(providers_df)
        .filter("problem <> 'no_current'")
        .isEmpty()
    )
    assert (
        audits.audit_fact_orphans(fact_df, providers_df, drugs_df)
        .filter("unknown_npi_rows > 0")
        .isEmpty()
    )
    assert warehouse.read(tables.DQ_RESULTS).isEmpty()

    assert run("run", "infer-providers", "repair-history") == 0
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_PROVIDER)
    ) == collect_sorted_rows(providers_df)


def test_alternating_batch_and_streaming_loads_ingest_each_file_once(
    warehouse, run, tmp_path
):
    for i, command in enumerate(["load", "watch", "load", "watch"]):
        write_landing_csv(tmp_path / "landing", f"{i}.csv", make_csv_line())
        assert run(command, tmp_path / "landing") == 0
    loaded_df = warehouse.read(tables.RAW_CLAIMS).select("file_name")
    assert collect_sorted_rows(loaded_df) == [(f"{i}.csv",) for i in range(4)]


def test_follow_resumes_from_checkpoint(spark, warehouse, run, tmp_path):
    for day, status in ((2, "FAIL"), (1, "PASS")):
        batch_dir = tmp_path / "results" / status
        batch_dir.mkdir(parents=True)
        write_extract(
            batch_dir,
            DQ_LOG,
            [("costs", "fact", 1, 0, None, status, utc(2026, 7, day))],
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
            assert (
                run("follow", "scorecard", tmp_path / "results", "--state-stores", 3)
                == 0
            )
            assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    state_stores = Path(warehouse.root.path).glob("_streams/*/state/0/[0-9]*")
    assert len(list(state_stores)) == 3
    scorecard_df = warehouse.read(tables.LIVE_SCORECARD).select(
        "status", "results_seen", "last_pass_at"
    )
    assert collect_sorted_rows(scorecard_df) == [("FAIL", 2, utc(2026, 7, 1))]


def test_watch_with_quarantine_recovers_from_duplicate_header(warehouse, run, tmp_path):
    write_landing_csv(
        tmp_path / "landing", "glued.csv", make_csv_line(), CSV_HEADER, make_csv_line()
    )
    assert run("watch", tmp_path / "landing") == 1
    write_landing_csv(tmp_path / "landing", "later.csv", make_csv_line())
    assert run("watch", tmp_path / "landing", "--quarantine") == 0
    assert warehouse.read(tables.STG_CLAIMS).count() == 3
    assert collect_sorted_rows(
        warehouse.read(tables.QUARANTINED_CLAIMS).select("file_name")
    ) == [("glued.csv",)]


def test_load_reports_every_file_and_runs_delivery_checks(
    warehouse, run, tmp_path, capsys
):
    for i in range(25):
        write_landing_csv(
            tmp_path / "landing", f"{i}.csv", make_csv_line(tot_drug_cst=str(i - 1))
        )
    assert run("load", tmp_path / "landing") == 0
    assert capsys.readouterr().out.count("\tLOADED\t") == 25
    assert collect_sorted_rows(
        warehouse.read(tables.DQ_RESULTS)["check_name", "records_checked", "status"]
    ) == [
        ("negative_drug_cost_delivery", 25, "FAIL"),
        ("null_npi_rate_delivery", 25, "PASS"),
        ("raw_to_staging_row_reconciliation_delivery", 25, "PASS"),
    ]


def test_all_load_commands_accept_stored_file_format(spark, warehouse, run, tmp_path):
    line = make_csv_line(tot_benes="n/a").replace(",", "|")
    options = ("--delimiter", "|", "--header-lines", 2, "--null-words", "", "n/a")
    assert run("define-format", "piped", *options) == 0
    for command in ("build", "load", "watch"):
        write_landing_csv(
            tmp_path / "landing", f"{command}.csv", "a second header", line
        )
        assert run(command, tmp_path / "landing", "--format", "piped") == 0
    assert run("load", tmp_path / "landing", "--format", "unknown") == 1
    assert warehouse.read(tables.LOAD_REJECTS).isEmpty()

    query = "SELECT tot_benes FROM raw_claims"
    assert run("sql", query, "--rows", 1, "--output", tmp_path / "out") == 0
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(None,)] * 3
    )


def test_merge_versions_corrections_without_restaging(warehouse, run, tmp_path):
    write_landing_csv(tmp_path / "landing", "a.csv", make_csv_line(prscrbr_npi="7"))
    assert (
        run(
            "load",
            tmp_path / "landing",
            "--then",
            "load-year",
            "--run-date",
            "2026-07-01",
        )
        == 0
    )
    update = {"update_id": 1, "npi": 7, "state": "CA", "changed_at": utc(2026, 7, 2)}
    write_extract(tmp_path, PROVIDER_UPDATES, [update])
    assert run("correct", "--npi", 7) == 1
    assert run("correct", "--npi", 7, "--set", "specialty=Urology") == 0
    assert run("correct", "--updates", PROVIDER_UPDATES.path(tmp_path)) == 0
    assert run("merge", "--run-date", "2026-07-03") == 0
    versions_df = warehouse.read(tables.DIM_PROVIDER).select(
        "is_current", "state", "specialty"
    )
    assert collect_sorted_rows(versions_df) == [
        (False, "NY", "Cardiology"),
        (True, "CA", "Urology"),
    ]


@pytest.mark.parametrize(("options", "versions"), [([], 2), (["--reseed"], 1)])
def test_withdraw_deletes_file_rows_and_allows_reload(
    warehouse, run, tmp_path, options, versions
):
    write_landing_csv(tmp_path / "landing", "right.csv", make_csv_line())
    write_landing_csv(
        tmp_path / "landing",
        "wrong.csv",
        make_csv_line(prscrbr_state_abrvtn="CA"),
        "broken",
    )
    assert run("load", tmp_path / "landing", "--then", "rebuild") == 0
    assert run("withdraw", "wrong.csv", *options) == 0
    assert collect_sorted_rows(warehouse.read(tables.FCT_CLAIMS).select("state")) == [
        ("NY",)
    ]
    assert warehouse.read(tables.DIM_PROVIDER).count() == versions
    assert warehouse.read(tables.LOAD_REJECTS).isEmpty()

    version = warehouse.snapshot().version
    assert run("withdraw", "wrong.csv", *options) == 0
    assert warehouse.snapshot().version == version
    assert run("load", tmp_path / "landing") == 0
    assert warehouse.read(tables.RAW_CLAIMS).count() == 2


def test_withdraw_succeeds_before_fact_table_is_built(warehouse, run, tmp_path):
    for file_name in ("right.csv", "wrong.csv"):
        write_landing_csv(tmp_path / "landing", file_name, make_csv_line())
    assert run("load", tmp_path / "landing", "--then", "stage") == 0
    assert run("withdraw", "wrong.csv") == 0
    for table in (tables.RAW_CLAIMS, tables.STG_CLAIMS):
        assert collect_sorted_rows(warehouse.read(table).select("file_name")) == [
            ("right.csv",)
        ]
    assert not warehouse.snapshot().has(tables.FCT_CLAIMS)


def test_settings_arguments_override_session_conf(spark):
    with pytest.raises(ValueError, match="spark.claimloom.warehouse"):
        Settings.from_session(spark)
    session_conf = {
        "spark.claimloom.warehouse": "a",
        "spark.claimloom.runDate": "2030-01-02",
    }
    with configured(spark, session_conf):
        assert Settings.from_session(spark, warehouse="b") == Settings(
            "b", date(2030, 1, 2), 2030
        )
