"""Base class for streaming jobs with a file source, a checkpoint and an idempotent micro-batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfledger.schemas import Feed, TableSpec
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.clustered_table import ClusteredTable
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import temporary_steps


class StreamJob(ABC):
    """A job that streams response files from the landing folder and updates the tables under ``output``.

    Jobs do not set a watermark because responses can arrive days late and must still be processed. Records are
    ordered by run date and fetch ID instead.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[Feed, ...]]

    def __init__(self, landing: Dataset, output: Location) -> None:
        self.spark = landing.spark
        self.landing = landing
        self.output = output

    @abstractmethod
    def transform(self, *responses: DataFrame) -> DataFrame:
        """Transform the input streams, one per feed, into the stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent.

        The batch is recomputed on every use, so materialize it first if it is needed more than once.
        """

    def start(
        self, files_per_batch: int | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. The query stops once caught up, unless ``every`` sets a trigger interval."""
        return (
            self.transform(
                *(
                    self.landing.response_stream(feed, files_per_batch)
                    for feed in self.feeds
                )
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.output / "checkpoints" / self.name).uri)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._handle_batch)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> StreamingQuery:
        """Process files added since the last checkpoint and return the terminated query with its progress metrics."""
        query = self.start(files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return an output table for this job, creating it if it does not exist."""
        table = KeyedTable(self.output, spec)
        table.create()
        return table

    def state_table(self, spec: TableSpec, lookup_key: str) -> ClusteredTable:
        """Return a state table for per-batch lookups on ``lookup_key``, creating it if it does not exist."""
        table = ClusteredTable(self.output, spec, lookup_key)
        table.create()
        return table

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.spark):
            self.apply(batch_df, f"{self.name} batch {batch_id}")
