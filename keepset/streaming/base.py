"""Base class for streaming jobs: one folder for checkpoints and output, and idempotent batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint in its folder after a restart.

    Spark replays an interrupted micro-batch with the same batch id. Every write is either keyed by
    that id or idempotent, so no input is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, such as "5 minutes".

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame | None:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the stored output."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the current stored output, or None before the first batch."""
