"""Base class and shared helpers for the streaming jobs.

Late data must never be dropped, so watermarks can't be used to evict rows from a state store. The
jobs keep their state in versioned tables instead: each micro-batch reads only the affected dates or
customers and appends only the changed rows. Spark replays a batch after a failure, so every job is
idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallylake.sources.files import MAX_FILE_AGE
from tallylake.sources.warehouse import Layer


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, using the given schema."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFileAge=MAX_FILE_AGE,
        maxBytesPerTrigger=bytes_per_batch,
    )
    return reader.parquet(folder)


def with_batch_version(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `version` column set to the batch ID."""
    return df.withColumn("version", F.lit(batch_id).cast("bigint"))


class StreamJob(ABC):
    """Maintains one table from a stream. Its checkpoint is tied to it, so both share a layer."""

    def __init__(self, layer: Layer, name: str):
        layer.require_parquet()
        self.spark = layer.spark
        self.layer = layer
        self.name = name

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def sweep(self) -> None:
        """Process input that the streaming source skips. Does nothing by default."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint, passing `trigger` to the stream writer."""
        writer = stream_df.writeStream.foreachBatch(self.apply)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(
            checkpointLocation=self.layer.state_path(self.name, "checkpoint")
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        self.sweep()
