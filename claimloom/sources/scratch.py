"""Store intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import Location, OwnedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """A fresh folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
        root = sc.getCheckpointDir()
    return Location(spark, root).new_folder(f"claimloom-{purpose}-")


def app_scoped_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = scratch_folder(spark, purpose)
    folder.make_folder()
    folder.remove_on_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, kept until the :func:`scratch_scope` or application ends.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also supports
    column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    df.write.parquet(folder.path)
    if scope is None:
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit. Required for each streaming micro-batch."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
