"""Cluster tables for data skipping and measure how many rows a filter scans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.hashing import deterministic_random
from claimloom.session import get_shuffle_partitions

# Bounds on rows per write task. The upper limit gives files of a few hundred megabytes.
_MIN_FILE_ROWS = 5_000
_MAX_FILE_ROWS = 20_000_000

# Predicate pushdown skips files and row groups, then pages within the remaining ones. Clustered
# tables of any size use Parquet's default row group size with this small page limit.
CLUSTERED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 500}


def cluster_by_range(
    df: DataFrame,
    columns: Sequence[str],
    split_by: Sequence[str] = (),
    expected_rows: int | None = None,
) -> DataFrame:
    """Range-partition and sort so each file and row group covers a narrow range of ``columns``.

    Ranges are used instead of Hive-style partitions, which cannot distinguish null from an empty
    string and produce small files for rare values. A skewed cluster is spread over adjacent files,
    first by ``split_by`` and then by a random salt.
    """
    partition_args = (
        []
        if expected_rows is None
        else [target_file_count(df.sparkSession, expected_rows)]
    )
    return (
        df.withColumn("_scatter", deterministic_random(df))
        .repartitionByRange(*partition_args, *columns, *split_by, "_scatter")
        .drop("_scatter")
        .sortWithinPartitions(*columns)
    )


def compute_cluster_offsets(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each cluster's ``cluster_start`` and ``cluster_rows`` from its expected ``count``.

    The unpartitioned window processes only one row per cluster.
    """
    preceding_window = Window.orderBy(*columns).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return counts_df.groupBy(*columns).agg(
        F.zeroifnull(F.sum(F.sum("count")).over(preceding_window)).alias(
            "cluster_start"
        ),
        F.sum("count").alias("cluster_rows"),
    )


def cluster_by_offsets(
    df: DataFrame, columns: Sequence[str], salt: Column, total_rows: int
) -> DataFrame:
    """Cluster like :func:`cluster_by_range`, using columns from :func:`compute_cluster_offsets`.

    This avoids range sampling, so ``df`` is computed only once. Within a cluster, rows with
    nearby ``salt`` values share a file.
    """
    num_files = target_file_count(df.sparkSession, total_rows)
    row_position = F.col("cluster_start") + F.pmod(salt, F.col("cluster_rows"))
    partition_id = F.floor(row_position / (total_rows // num_files + 1)).cast("int")
    return df.repartitionById(num_files, partition_id).sortWithinPartitions(*columns)


def target_file_count(spark: SparkSession, expected_rows: int) -> int:
    """Return the shuffle partition count, clamped to avoid very small or very large files."""
    min_files = expected_rows // _MAX_FILE_ROWS + 1
    max_files = expected_rows // _MIN_FILE_ROWS + 1
    return min(max(get_shuffle_partitions(spark), min_files), max_files)


@dataclass(frozen=True)
class ScanMetrics:
    """Total, scanned and matched row counts for a filtered table scan."""

    table_rows: int
    rows_read: int
    rows_matched: int

    @property
    def fraction(self) -> float:
        return self.rows_read / self.table_rows if self.table_rows else 0.0


def measure_scan(table: DataFrame, condition: Column) -> ScanMetrics:
    """Run a filter on a stored table and return the row metrics of its file scans."""
    execution = table.filter(condition).select()._jdf.queryExecution()
    rows_matched = execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    rows_read = sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )
    return ScanMetrics(table.count(), rows_read, rows_matched)
