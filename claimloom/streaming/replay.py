"""Replay stored rows through a streaming job to backfill its tables.

The rows are written once, grouped by delivery key. The deliveries are then moved into the
stream's source directory in a few batches. For each batch, the job resumes from its checkpoint
and stops after processing all available data, as it would in a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.delimited import RELEASE_CSV, FileFormat
from claimloom.plans.load import PostLoadHook
from claimloom.sources.deliveries import DeliveryBatches
from claimloom.sources.files import file_stream_reader
from claimloom.sources.landing import LandingFolder
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.claims import watch_folder
from claimloom.streaming.sink import get_streaming_session

StreamingJob = Callable[[Warehouse, DataFrame], DataStreamWriter]

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamingJob,
    warehouse: Warehouse,
    df: DataFrame,
    *,
    delivery: Column | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
    state_stores: int | None = None,
) -> None:
    """Stream all rows of ``df`` through ``job``.

    Rows with the same ``delivery`` key arrive together, and deliveries are ordered by the key's
    string value. Without a key, the order is unspecified. Stateful jobs need ``state_stores``.
    """
    if delivery is None:
        delivery = F.pmod(F.xxhash64(*df.columns), num_batches)
    deliveries = DeliveryBatches.of_rows(df, delivery)
    reader = file_stream_reader(
        get_streaming_session(warehouse.spark, state_stores)
    ).schema(df.schema)
    writer = job(warehouse, reader.parquet(deliveries.folder.path))
    for _ in deliveries.in_waves(num_batches):
        writer.start().awaitTermination()


def replay_files(
    warehouse: Warehouse,
    lines_df: DataFrame,
    post_load_hook: PostLoadHook,
    file_format: FileFormat = RELEASE_CSV,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> LandingFolder:
    """Ingest archived lines as CSV files arriving in a landing folder, and return that folder."""
    deliveries = DeliveryBatches.of_lines(
        lines_df, F.pmod(F.xxhash64("file_name"), num_batches), file_format
    )
    landing = LandingFolder(warehouse.spark, deliveries.folder.path, file_format)
    writer = watch_folder(warehouse, landing, post_load_hook)
    for _ in deliveries.in_waves(num_batches):
        writer.start().awaitTermination()
    return landing
