"""Surrogate key generation."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.sources.layout import cluster_by_range
from claimloom.sources.scratch import materialize


def with_dense_keys(df: DataFrame, key_col: str, start: int = 1) -> DataFrame:
    """Assign consecutive surrogate keys from ``start``, ordered by all columns of ``df``.

    Rows are sorted and written to files once. Each key is the row's index in its file, offset by
    the row count of the preceding files. This avoids moving all rows to a single partition and
    keeps keys deterministic across retries and reruns.
    """
    materialized = materialize(cluster_by_range(df, df.columns))
    if len(materialized.inputFiles()) == 1:
        return materialized.select(
            (F.col("_metadata.row_index") + start).alias(key_col), "*"
        )
    indexed = materialized.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    # One entry per file. Sort by name length first, as part numbers are only padded to five digits.
    row_counts = dict(indexed.groupBy("_file").count().collect())
    files = sorted(row_counts, key=lambda name: (len(name), name))
    first_keys = list(accumulate((row_counts[name] for name in files), initial=start))[
        :-1
    ]
    offsets = df.sparkSession.createDataFrame(
        pa.table({"_file": files, "_first": first_keys}), "_file string, _first bigint"
    )
    return indexed.join(F.broadcast(offsets), "_file").select(
        (F.col("_first") + F.col("_index")).alias(key_col), *df.columns
    )


def get_next_key(table: DataFrame, key_col: str) -> int:
    """Return the maximum key in ``table`` plus one, or 1 if the table is empty."""
    max_key = table.agg(F.max(key_col)).first()[0]
    return 1 if max_key is None else max_key + 1
