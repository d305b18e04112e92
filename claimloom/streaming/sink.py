"""Commit micro-batches to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimloom.session import clone_session
from claimloom.sources.scratch import scratch_scope
from claimloom.sources.warehouse import Transaction, Warehouse

# The streams keep one state row per file or check, so a few state partitions are enough.
DEFAULT_STATE_PARTITIONS = 8


def get_streaming_session(
    spark: SparkSession, state_stores: int | None
) -> SparkSession:
    """Return a cloned session with ``state_stores`` shuffle partitions, or ``spark`` if None.

    Spark keeps one state store per shuffle partition and commits each in every batch, which is
    slow in a session sized for the claims data. A checkpoint retains its initial partition count.
    """
    if state_stores is None:
        return spark
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(state_stores)})


def create_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Create an ``availableNow`` stream writer that checkpoints under the warehouse root.

    Override the trigger before calling ``start()`` to keep the query running.
    """
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.root.path}/_streams/{name}"
        )
        .outputMode("update")
        .trigger(availableNow=True)
    )


def create_transactional_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame, int], object],
) -> DataStreamWriter:
    """Create a stream writer that runs ``process_batch`` in one transaction per micro-batch.

    Spark replays the last batch if it stopped before checkpointing its completion. The batch ID
    is committed atomically with the batch's rows, so a replay is detected and writes nothing.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction() as tx:
            last_committed_id = tx.progress(name)
            if last_committed_id is None or batch_id > last_committed_id:
                process_batch(tx, batch_df, batch_id)
                tx.merge_appends()
                tx.record_progress(name, batch_id)
            elif batch_id == last_committed_id:
                # Force evaluation: the state store only advances if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of '{name}' is at batch {batch_id}, but the warehouse holds "
                    f"batch {last_committed_id}; restore the checkpoint that belongs to it"
                )

    return create_checkpointed_writer(stream_df, warehouse, name).foreachBatch(
        commit_batch
    )
