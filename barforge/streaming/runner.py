"""Running streaming queries to completion over replays, and reading their results.

Outputs are written with ``foreachBatch`` into one folder per micro-batch
(``batch=<id>``, overwritten if the batch is replayed after a failure), so a
restart from the checkpoint never duplicates a batch's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch to ``path/batch=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def latest_writer(path: str, key: str):
    """foreachBatch function keeping, per ``key`` value, only its latest emitted rows.

    Each micro-batch replaces just the ``key`` partitions it carries (dynamic
    partition overwrite), so the folder holds one current snapshot per key
    however long the stream runs.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))
    return write


def start(writer, spark: SparkSession | None = None, chained: bool = True) -> StreamingQuery:
    """Start a streaming writer with its state partitioned over the cluster's cores.

    The shuffle partition count of a streaming query is fixed by its first
    start and kept in the checkpoint; it is set to the default parallelism
    for the start (Spark's default of 200 would make every micro-batch
    commit 200 state partitions per stateful operator, however small the
    stream) and restored afterwards.

    Chained aggregations need input to be judged by the watermark of the
    batch before.  A query with one aggregation is started with ``chained``
    off: input is then late as soon as its own batch's watermark says so.
    """
    spark = spark or SparkSession.getActiveSession()
    settings = {"spark.sql.shuffle.partitions": str(max(spark.sparkContext.defaultParallelism, 1)),
                "spark.sql.streaming.statefulOperator.allowMultiple": str(chained).lower()}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_to_end(writer, checkpoint: str, *, query_name: str | None = None, chained: bool = True,
               spark: SparkSession | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has consumed everything.

    Pass the writer's session as ``spark`` after other queries with Python
    sinks: those can leave a session of their own as the active one.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    q = start(w, spark, chained)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All rows written by :func:`batch_writer` or :func:`latest_writer`, with their ``batch`` id column.

    With ``schema`` (of the rows without ``batch``), a stream that had nothing
    to write gives no rows; any other failure to read is an error.
    """
    if schema is None:
        return spark.read.parquet(path)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    try:
        return spark.read.schema(stored).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], stored)


def to_console(df: DataFrame, num_rows: int = 5, truncate: bool = False,
               output_mode: str = "append") -> StreamingQuery:
    """Print a stream's rows as they arrive (for inspection during development)."""
    return start(df.writeStream.format("console").outputMode(output_mode)
                 .option("numRows", num_rows).option("truncate", str(truncate).lower()),
                 df.sparkSession)
