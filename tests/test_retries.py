"""Tests for jobs whose tasks fail midway and are retried, as happens on executor loss."""

from __future__ import annotations

from claimloom.operators.keys import with_dense_keys
from claimloom.plans.load import load_lines
from claimloom.sources.landing import LandingFolder
from claimloom.tables import LOAD_REJECTS, RAW_CLAIMS
from tests.support import (
    configured,
    make_csv_line,
    write_landing_csv,
    inject_task_failure,
    collect_sorted_rows,
)

SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "20000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32",
    "spark.sql.adaptive.enabled": "false",
}


def test_retried_load_writes_each_line_once_and_preserves_line_numbers(
    spark, warehouse, tmp_path
):
    lines = [
        make_csv_line(tot_clms=str(n)) if n % 50 else "a broken line"
        for n in range(2, 600)
    ]
    write_landing_csv(tmp_path / "landing", "large.csv", *lines)
    with configured(spark, SMALL_TASK_CONF), warehouse.transaction() as tx:
        load_lines(
            tx,
            inject_task_failure(
                LandingFolder(spark, str(tmp_path / "landing")).lines()
            ),
        )

    loaded_df = warehouse.read(RAW_CLAIMS).selectExpr("int(tot_clms)")
    assert collect_sorted_rows(loaded_df) == [(n,) for n in range(2, 600) if n % 50]
    rejected_df = warehouse.read(LOAD_REJECTS).select("line_no")
    assert collect_sorted_rows(rejected_df) == [(n,) for n in range(50, 600, 50)]


def test_dense_keys_are_deterministic_across_task_retries(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("id * 7 % 1000 AS npi")
    with configured(spark, SMALL_TASK_CONF):
        keyed_rows = collect_sorted_rows(
            inject_task_failure(with_dense_keys(inject_task_failure(df), "key"))
        )
    assert keyed_rows == [(index + 1, index // 3) for index in range(3000)]
