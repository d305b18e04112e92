"""Shared fixtures for the Spark session, warehouses and extracts."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.session import build_session
from claimloom.sources.warehouse import Warehouse
from tests import handwritten, odd_extracts
from tests.support import NO_BROADCAST_CONF, configured, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        # Four threads, with one retry per failed task.
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    with configured(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """The smallest shared extracts plus edge cases, skewed so one NPI has a third of the claims."""
    return odd_extracts.write_edge_case_extracts(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A directory of empty extracts."""
    return odd_extracts.write_empty_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on input rows passed by extract name."""
    return partial(handwritten.run_on, spark, tmp_path)
