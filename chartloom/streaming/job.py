"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartloom.runtime.scratch import scratch_scope
from chartloom.sources.database import Database

StreamFactory = Callable[[str], DataFrame]


class StreamJob(ABC):
    """Incrementally updates tables in `folder` as files arrive in the tables of `source`.

    The folder also holds the checkpoint, so a restarted job resumes where it stopped. Writes are idempotent:
    an interrupted batch is replayed with the same id and overwrites its own output.
    """

    # Enable to persist each batch when it is expensive to compute and feeds several tables.
    reads_batch_repeatedly = False

    def __init__(self, source: Database, folder: str):
        self.spark = source.spark
        self.source = source
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def prepare(self, read_stream: StreamFactory) -> DataFrame:
        """Build the streaming DataFrame, using `read_stream` to open source tables as streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write it to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a `trigger_interval` such as '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(lambda table: self.source.stream(table, files_per_batch))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.reads_batch_repeatedly:
            batch.persist()
        try:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)
        finally:
            batch.unpersist()
