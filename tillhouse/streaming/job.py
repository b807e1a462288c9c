"""Base class for streaming jobs, providing file ingestion and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.tables import SCHEMAS


@dataclass
class StreamJob(ABC):
    """Ingest Parquet files arriving in `<inbox>/<table>/` into tables under `root`.

    A backlog is processed in micro-batches of at most `files_per_batch` files.
    """

    name: ClassVar[str]

    spark: SparkSession
    inbox: str
    root: str
    files_per_batch: int = 10_000

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's output table."""

    def arrivals(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # By default, Spark skips files more than a week older than the newest file seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(f"{self.inbox}/{table}")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a trigger interval like "1 minute".

        Without an interval, the query stops after processing all currently available files.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.root}/checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, blocking until done."""
        self.start().awaitTermination()
