"""File stream sources, checkpoint and trigger configuration, and handles for running streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job. The checkpoint must be on shared storage.

    With an ``interval`` such as ``"1 minute"`` the job runs indefinitely. Without one it processes the available
    data and stops. In both cases, restarting with the same ``checkpoint`` resumes the job.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame, sink_name: str) -> DataStreamWriter:
        """Create a stream writer with the configured trigger and a checkpoint subdirectory for ``sink_name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/{sink_name}"
        ).trigger(**trigger)


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming ``queries`` that update it. ``read`` returns it as of the last completed micro-batch."""

    read: Callable[[], DataFrame]
    queries: tuple[StreamingQuery, ...]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = 1000,
) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir``, oldest first, up to ``files_per_batch`` per micro-batch."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(source_dir)
    )
