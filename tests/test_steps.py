"""Tests for phased step execution and the shared Spark session."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier, Event

import pytest

from claimloom.plans.steps import StepFailedError, run_phases
from claimloom.session import DEFAULT_CONFIG, apply_defaults, run_concurrently
from claimloom.tables import DIM_DRUG
from tests.support import create_df

TIMEOUT_SECONDS = 60


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=TIMEOUT_SECONDS)

    def get_scheduler_pool() -> str:
        start_barrier.wait()
        return sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(spark, get_scheduler_pool, get_scheduler_pool) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_failed_phase_rolls_back_step_that_finishes_after_failure(spark, warehouse):
    step_failed, next_phase_ran = Event(), Event()

    def fail(_):
        step_failed.set()
        raise ZeroDivisionError

    def write(tx):
        assert step_failed.wait(TIMEOUT_SECONDS)
        tx.replace(DIM_DRUG, create_df(spark, DIM_DRUG.ddl, [(1,)]))

    with pytest.raises(StepFailedError, match="step 'fail' failed"):
        run_phases(
            warehouse,
            [{"write": write, "fail": fail}, {"on": lambda _: next_phase_ran.set()}],
        )

    assert not next_phase_ran.is_set() and warehouse.snapshot().version == 0
    assert list(Path(warehouse.root.path).rglob("*.parquet")) == []


def test_apply_defaults_preserves_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    apply_defaults(session)
    overridden_keys = {
        key for key, value in DEFAULT_CONFIG.items() if session.conf.get(key) != value
    }
    assert overridden_keys == {
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.session.timeZone",
    }
