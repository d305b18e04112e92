"""Registry of the streaming jobs that read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from claimloom.sources import extracts
from claimloom.sources.files import file_stream_reader
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import claims, monitoring, providers
from claimloom.streaming.replay import StreamingJob
from claimloom.streaming.sink import DEFAULT_STATE_PARTITIONS, get_streaming_session


@dataclass(frozen=True)
class FeedSpec:
    """A streaming job, the extract that defines its input schema, and whether it is stateful."""

    job: StreamingJob
    extract: extracts.Extract
    stateful: bool = False

    def follow(
        self,
        warehouse: Warehouse,
        folder: str,
        state_partitions: int = DEFAULT_STATE_PARTITIONS,
    ) -> DataStreamWriter:
        """Return a stream writer that runs the job on files arriving in ``folder``."""
        session = get_streaming_session(
            warehouse.spark, state_partitions if self.stateful else None
        )
        return self.job(
            warehouse,
            file_stream_reader(session).schema(self.extract.ddl).parquet(folder),
        )


FEEDS = {
    "provider-history": FeedSpec(providers.merge_runs, extracts.PROVIDER_UPDATES),
    "provider-latest": FeedSpec(providers.upsert_latest, extracts.PROVIDER_UPDATES),
    "claim-totals": FeedSpec(claims.running_totals, extracts.RAW_CLAIMS),
    "file-checks": FeedSpec(monitoring.check_files, extracts.RAW_CLAIMS, stateful=True),
    "scorecard": FeedSpec(monitoring.live_scorecard, extracts.DQ_LOG, stateful=True),
    "load-windows": FeedSpec(monitoring.load_windows, extracts.LOAD_LOG),
}
