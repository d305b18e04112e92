"""Simulate incremental file delivery by writing files once and moving them in batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from claimloom.functions.delimited import RELEASE_CSV, FileFormat
from claimloom.sources.files import Location
from claimloom.sources.landing import FILE_NAME_TABLE, write_deliveries
from claimloom.sources.scratch import app_scoped_folder

_PARTITION_PREFIX = "delivery="


class DeliveryBatches:
    """Partitions of files pending delivery, and the destination ``folder`` they are moved to."""

    def __init__(self, root: Location):
        self._held = root / "held"
        self.folder = root / "arrived"
        self.folder.make_folder()

    @classmethod
    def of_rows(cls, df: DataFrame, partition_col: Column) -> DeliveryBatches:
        """Write a DataFrame as pending Parquet files, partitioned by ``partition_col``."""
        batches = cls(app_scoped_folder(df.sparkSession, "deliveries"))
        df.withColumn("delivery", partition_col).write.partitionBy("delivery").parquet(
            batches._held.path
        )
        return batches

    @classmethod
    def of_lines(
        cls,
        lines_df: DataFrame,
        partition_col: Column,
        file_format: FileFormat = RELEASE_CSV,
    ) -> DeliveryBatches:
        """Write archived lines as pending CSV files; ``partition_col`` must be constant per file."""
        batches = cls(app_scoped_folder(lines_df.sparkSession, "deliveries"))
        deliveries_df = lines_df.withColumn("delivery", partition_col)
        write_deliveries(
            deliveries_df, batches._held.path, file_format, grouped_by=["delivery"]
        )
        (batches._held / FILE_NAME_TABLE).move_to(batches.folder / FILE_NAME_TABLE)
        return batches

    def arrive(self, partition_value: object) -> bool:
        """Move a pending partition into ``folder`` and return whether it existed."""
        pending_dir = self._held / f"{_PARTITION_PREFIX}{partition_value}"
        if found := pending_dir.exists():
            pending_dir.move_to(self.folder / f"{_PARTITION_PREFIX}{partition_value}")
        return found

    def in_waves(self, num_batches: int) -> Iterator[int]:
        """Deliver all partitions in lexicographic order, yielding the index after each batch."""
        partition_values = [
            name.removeprefix(_PARTITION_PREFIX)
            for name in self._held.names(f"{_PARTITION_PREFIX}*")
        ]
        boundaries = (
            batch_index * len(partition_values) // num_batches
            for batch_index in range(num_batches + 1)
        )
        for batch_index, (start, end) in enumerate(pairwise(boundaries)):
            for partition_value in partition_values[start:end]:
                self.arrive(partition_value)
            yield batch_index
