"""Replays of captured topics and frame feeds as streaming sources.

A capture is a stored table of what a stream reader delivered.  To run the
streaming jobs over it, the capture is staged as a replay folder: records in
delivery order (by broker time within the capture), cut into ``slices`` of
equal file count, each slice committed by its own write so that the file
stream source delivers the slices in order, one micro-batch per slice when
read with ``maxFilesPerTrigger = files_per_slice``.  Copies of a record
(same ``(topic, partition, offset)``) are written once, as a broker reader
would deliver them.  Each row also records its slice (``replay_slice``);
stream readers with a fixed schema ignore it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Replay:
    path: str
    slices: int
    files_per_slice: int


def _slice_column(df: DataFrame, order_col: str, slices: int):
    if slices == 1:
        return F.lit(0)
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or lo == hi:
        return F.lit(0)
    span = (hi - lo).total_seconds() if hasattr(hi - lo, "total_seconds") else float(hi - lo)
    rel = F.col(order_col).cast("double") - F.lit(lo).cast("double")
    return F.least(F.floor(rel / F.lit(span) * slices), F.lit(slices - 1)).cast("int")


def stage_replay(df: DataFrame, path: str, *, order_col: str, slices: int = 1,
                 files_per_slice: int = 4, distinct: bool = True) -> Replay:
    """Write ``df`` as a replay folder of ``slices`` ordered slices of ``order_col``."""
    if slices == 1:
        # Dealt by all columns, copies meet in the task that writes them.
        src = df.repartition(files_per_slice, *df.columns).distinct() if distinct else df.repartition(files_per_slice)
        src.withColumn("replay_slice", F.lit(0)).write.mode("append").parquet(path)
        return Replay(path, slices, files_per_slice)
    src = df.distinct() if distinct else df
    # Kept for the slice writes, so the de-duplication runs once, not per slice.
    src = src.withColumn("replay_slice", _slice_column(src, order_col, slices)).persist()
    try:
        for i in range(slices):
            part = src.where(F.col("replay_slice") == i)
            part.repartition(files_per_slice).write.mode("append").parquet(path)
    finally:
        src.unpersist()
    return Replay(path, slices, files_per_slice)


def stage_slices(df: DataFrame, path: str, *, order_col: str, slices: int,
                 files_per_slice: int = 4, distinct: bool = True):
    """Like :func:`stage_replay`, but yields after each committed slice.

    Lets a caller run (or stop and restart) a stream between slices.
    """
    src = df.distinct() if distinct else df
    src = src.withColumn("replay_slice", _slice_column(src, order_col, slices)).persist()
    try:
        for i in range(slices):
            part = src.where(F.col("replay_slice") == i)
            part.repartition(files_per_slice).write.mode("append").parquet(path)
            yield i
    finally:
        src.unpersist()
