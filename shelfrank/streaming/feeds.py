"""File-based streaming sources and the base class for all streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.partitioning import estimate_task_count
from shelfrank.session import apply_runtime_defaults, get_parallelism
from shelfrank.sources import files
from shelfrank.sources.schemas import SCHEMAS
from shelfrank.sources.store import Scratch

_FILES_PER_CORE = 8


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory using the source table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, folder: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Copy `df` unchanged to a new feed directory and stream it back in micro-batches.

    The data file count excludes the `_SUCCESS` marker.
    """
    spark = df.sparkSession
    df.repartition(num_batches * estimate_task_count(df)).write.parquet(folder)
    num_files = max(files.count_files(spark, folder) - 1, 1)
    return read_feed(
        spark,
        folder,
        table,
        min(
            math.ceil(num_files / num_batches), _FILES_PER_CORE * get_parallelism(spark)
        ),
    )


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output in one directory.

    Restarting a job with the same directory resumes it from the checkpoint. Spark may then replay the
    last micro-batch, so `absorb` must use the batch ID to stay idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        apply_runtime_defaults(spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute').

        If `interval` is omitted, process all available data and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._hand_over)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the output."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch before `absorb`, so state is updated exactly once and joins have size statistics."""
        with Scratch(self.spark) as scratch:
            self.absorb(scratch.keep(batch_df), batch_id)
