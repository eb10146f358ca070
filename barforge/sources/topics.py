"""Message topics as DataFrames.

A topic is read either from a broker (``format("kafka")``) or from a captured
replay: Parquet files with the broker's envelope columns ``key, value, topic,
partition, offset, timestamp, timestampType``.  Captures can hold a record
twice under the same ``(topic, partition, offset)``; readers that need each
record once call :func:`distinct_records` on the projected columns they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas

RECORD_ID = ["topic", "partition", "offset"]


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_on: list[str] | None = None,
               ) -> DataFrame:
    """One stored table of a dataset folder (``<dir>/<name>.parquet``).

    With ``spread_on``, a table whose scan has fewer splits than the cluster
    has cores (a file of few row groups) is hash-partitioned on those columns
    across all cores, so that CPU-heavy parsing does not run in a couple of
    tasks; a large table keeps its scan splits and no shuffle is added.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread_on:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, *spread_on)
    return df


def read_topic(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
               topic: str | None = None) -> DataFrame:
    """A topic as a batch DataFrame, from a capture folder or a broker.

    ``kafka`` holds ``kafka.*`` options (for example
    ``{"kafka.bootstrap.servers": "host:9092"}``); the whole topic is read
    from the earliest to the latest offset.
    """
    if kafka is not None:
        reader = spark.read.format("kafka").option("subscribe", topic)
        reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.schema(schemas.ENVELOPE).parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
                      topic: str | None = None, starting_offsets: str = "earliest",
                      fail_on_data_loss: bool = True, max_files_per_trigger: int | None = None,
                      ) -> DataFrame:
    """A topic as a streaming DataFrame with the envelope columns.

    From a broker: subscribe from ``starting_offsets`` ("earliest", "latest"
    or a JSON offset map); ``fail_on_data_loss=False`` goes on when offsets
    have been aged out.  From a replay folder: every Parquet file is a slice
    of the capture, delivered in file-name order, ``max_files_per_trigger``
    files per micro-batch.
    """
    if kafka is not None:
        reader = (spark.readStream.format("kafka").option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Copies of a record share ``(topic, partition, offset)`` and every other
    column, so a distinct over the (already projected) columns removes them.
    Unlike ``dropDuplicates`` this plans as a hash aggregate keyed on the
    columns themselves, which spreads evenly however skewed the symbols are.
    """
    return df.distinct()


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text beside the broker timestamp."""
    return messages.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("symbol_key"),
        F.col("value").cast("string").alias("json_str"),
        F.col("timestamp").alias("broker_ts"),
    )


def encode_keyed(df: DataFrame, key: str, value_cols: list[str] | None = None) -> DataFrame:
    """Keyed JSON messages: ``key`` column as text, value = JSON of the row."""
    cols = value_cols or df.columns
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*cols)).alias("value"))


def write_topic(df: DataFrame, *, path: str | None = None, kafka: dict | None = None,
                topic: str | None = None, mode: str = "append") -> None:
    """Publish ``key, value`` rows to a broker topic or a folder of JSON-line files."""
    if kafka is not None:
        writer = df.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in kafka.items():
            writer = writer.option(k, v)
        writer.save()
        return
    df.select("key", "value").write.mode(mode).parquet(path)


def topic_stream_writer(messages: DataFrame, checkpoint: str, *, path: str | None = None,
                        kafka: dict | None = None, topic: str | None = None,
                        output_mode: str = "append"):
    """A checkpointed stream writer of ``key, value`` messages to a broker topic or a folder.

    Returns the configured ``DataStreamWriter``; the caller picks the trigger
    and starts it.  The folder sink is exactly-once through its own log; the
    broker sink is at-least-once, and readers keep the newest record per key.
    """
    writer = (messages.select("key", "value").writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if kafka is not None:
        writer = writer.format("kafka").option("topic", topic)
        for k, v in kafka.items():
            writer = writer.option(k, v)
        return writer
    return writer.format("parquet").option("path", path)
