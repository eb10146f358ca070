"""Folders that count only once their write is complete.

Spark puts a ``_SUCCESS`` file into a folder when a write has ended.  Streams
write every micro-batch into a folder named by its number.  A replayed batch
leaves a complete folder alone and writes a half-written one anew, and readers
look at complete folders only; so nothing that can be read is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DONE = "_SUCCESS"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write has ended."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(f"{path}/*/{DONE}")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(file.getPath().getParent().getName() for file in files or [])


def make_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def write_once(rows: DataFrame, path: str, name: str) -> None:
    """Write ``rows`` to the folder ``name`` in ``path``, unless an earlier try has completed it."""
    if name not in complete_folders(rows.sparkSession, path):
        rows.write.mode("overwrite").parquet(f"{path}/{name}")


def read_folders(spark: SparkSession, path: str, names: list[str], schema: T.StructType | str) -> DataFrame:
    """The rows of some complete folders; none where there are no names."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in names])


def latest_version(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The rows of the newest complete one of numbered folders, or of the newest before a number."""
    versions = [int(name) for name in complete_folders(spark, path)]
    newest = max((v for v in versions if before is None or v < before), default=None)
    return read_folders(spark, path, [] if newest is None else [str(newest)], schema)
