"""Base classes for streaming jobs, covering the file source, restarts and log replay."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortscore.operators.batches import split_by_arrival


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files: int | None
) -> DataFrame:
    """Stream Parquet files from ``path``, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    ).parquet(path)


class StreamJob(ABC):
    """A job that streams Parquet files from a landing directory and writes all state and output under ``folder``.

    Restarting a job with the same ``folder`` resumes from its checkpoint.
    """

    source_schema: StructType | str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def source(self, landing_dir: str, max_files: int | None) -> DataFrame:
        return read_file_stream(self.spark, landing_dir, self.source_schema, max_files)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Run a batch every ``trigger_interval`` (e.g. "10 minutes"); if unset, process available files and stop."""
        writer = self.writer(self.source(landing_dir, max_files)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have landed since the last run."""
        self.start(landing_dir).awaitTermination()

    def replay(self, log: DataFrame, arrival_column: str) -> DataFrame:
        """Replay ``log`` in ``arrival_column`` order, restarting the job for each batch, and return the result."""
        landing_dir = f"{self.folder}/landing"
        for batch in split_by_arrival(log, arrival_column):
            batch.write.parquet(landing_dir, mode="append")
            self.catch_up(landing_dir)
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to persisted tables using ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark retries an interrupted batch on restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)
