"""Base class and micro-batch storage shared by the streaming jobs.

Late listing rows must never be dropped, so a watermark cannot be used to evict state. Jobs whose
state grows with the data keep it in date-partitioned tables instead of Spark's state store, and
each micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leaselake.schema import Schema
from leaselake.sources import folders
from leaselake.sources.partitioned import PartitionedTable


class StreamJob:
    """Base class for a streaming job that keeps its tables and checkpoint under one directory.

    Restarting a job with the same `root` resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, as a restart can replay the last batch."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's current output from its stored tables."""
        raise NotImplementedError

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer that populates the job's tables."""
        return stream_df.writeStream.foreachBatch(self.process)

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as `processingTime`."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.root}/_progress"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class MicroBatchStore:
    """A table partitioned by day and batch ID, so a replayed batch overwrites only its own rows."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Schema, day: str = "snapshot_date"
    ):
        self.table = PartitionedTable(
            spark, path, layout | {"batch_id": "bigint"}, (day, "batch_id")
        )

    def add(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a micro-batch and return the days it has rows for."""
        table = self.table
        table.write(df.withColumn("batch_id", lit(batch_id)))
        paths_by_day = {
            day: table.folder((day, batch_id)) for day in table.partitions()
        }
        return [
            day
            for day, path in paths_by_day.items()
            if folders.exists(table.spark, path)
        ]

    def read(
        self, days: Iterable[date] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the given days (all by default), optionally only batches before `before_batch`."""
        df = self.table.read(days)
        if before_batch is not None:
            df = df.filter(col("batch_id") < before_batch)
        return df.drop("batch_id")
