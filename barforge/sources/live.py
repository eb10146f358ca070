"""Topics that live jobs read and publish: on a broker, or in a folder.

A folder topic holds one folder of Parquet records with the broker's envelope
for each published micro-batch.  Like a broker it only grows, and its records
have offsets that rise within a partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas
from barforge.sources.folders import make_folder, write_once
from barforge.sources.topics import read_topic, read_topic_stream, write_topic

# Offsets of folder topics: the batch number above, the row number within a partition below.
ROW_BITS = 33


@dataclass(frozen=True)
class Topic:
    """A topic ``name`` on a broker (``kafka``: ``kafka.*`` options) or in the folder ``path``.

    ``files_per_batch`` bounds the micro-batches read from a folder.
    """

    name: str
    path: str | None = None
    kafka: Mapping[str, str] | None = None
    files_per_batch: int | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        """All records so far, as a batch."""
        if self.kafka is not None:
            return read_topic(spark, kafka=dict(self.kafka), topic=self.name)
        make_folder(spark, self.path)
        return spark.read.schema(schemas.ENVELOPE).option("recursiveFileLookup", True).parquet(self.path)

    def stream(self, spark: SparkSession, starting_offsets: str = "earliest") -> DataFrame:
        """The records as a stream; only a broker can start anywhere but at the earliest."""
        if self.kafka is not None:
            return read_topic_stream(spark, kafka=dict(self.kafka), topic=self.name, starting_offsets=starting_offsets)
        make_folder(spark, self.path)
        reader = spark.readStream.schema(schemas.ENVELOPE).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame, batch: int) -> None:
        """Publish ``key, value`` rows of micro-batch number ``batch``.

        A replayed batch is published once in a folder.  On a broker it can be
        published again; readers keep the newest record per key.
        """
        if self.kafka is not None:
            return write_topic(messages, kafka=dict(self.kafka), topic=self.name)
        row = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
        records = messages.select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            F.lit(self.name).alias("topic"), F.spark_partition_id().alias("partition"),
            (F.lit(batch << ROW_BITS).cast("long") + row).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
        write_once(records, self.path, f"batch-{batch}")
