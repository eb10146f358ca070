"""Keyed tables built from update-mode topics.

A bar topic carries every revision of a bar; a forecast topic can carry a
window twice.  A merge keeps, per key, the values of the newest record (greatest
``(timestamp, partition, offset)``), whatever their content, and the ids of the
records merged into it.  So merging is the same in any order and any grouping,
and a record that comes twice counts once.

A stored table is a folder of segments, each the merged rows of a range of
micro-batches.  An upsert writes one small segment and reads nothing.  Every
``FAN_IN`` segments of a size are merged into one of the next size, so each row is
rewritten a few times only and readers merge a few segments.  Segments become
visible when complete (see :mod:`barforge.sources.folders`): a half-written
micro-batch is completed when it is replayed, a finished one changes nothing.
Covered segments are left for the table's owner to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.sources.folders import complete_folders, read_folders, write_once
from barforge.sources.topics import RECORD_ID

ORDER = ["timestamp", "partition", "offset"]
BAR_KEY, FORECAST_KEY = ["symbol", "event_ts"], ["symbol", "t"]
FAN_IN = 8


def _newest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the newest record's values in ``_v``, the distinct record ids in ``_records``."""
    stamped = rows.select(*keys, F.struct(F.struct(*ORDER).alias("order"), *values).alias("_v"),
                          F.struct(*RECORD_ID).alias("_record"))
    return stamped.groupBy(*keys).agg(F.max_by("_v", "_v.order").alias("_v"), F.collect_set("_record").alias("_records"))


def bar_revisions(decoded: DataFrame) -> DataFrame:
    """Decoded bar records, copies included, merged per ``(symbol, event_ts)``."""
    known = decoded.where(F.col("symbol").isNotNull() & F.col("event_ts").isNotNull())
    return _newest(known, BAR_KEY, ["open", "high", "low", "close", "vol"])


def forecast_revisions(decoded: DataFrame) -> DataFrame:
    """Decoded forecast records, copies included, merged per ``(symbol, t)``, ``t`` being the window time."""
    rows = decoded.withColumns({
        "t": F.coalesce("event_ts", "window_end_time"),
        "bar_duration_seconds": F.coalesce(F.col("bar_duration_seconds"), F.lit(1).cast("long"))})
    return _newest(rows.where(F.col("symbol").isNotNull() & F.col("t").isNotNull()), FORECAST_KEY,
                   ["past_30", "sma_30", "vol_30", "forecast", "bar_duration_seconds"])


def combine(merged: DataFrame, keys: list[str]) -> DataFrame:
    """Merged rows of several segments merged again."""
    return merged.groupBy(*keys).agg(F.max_by("_v", "_v.order").alias("_v"),
                                     F.array_distinct(F.flatten(F.collect_list("_records"))).alias("_records"))


def current_rows(merged: DataFrame, keys: list[str]) -> DataFrame:
    """Keys, values and the number of ``revisions`` of merged rows."""
    return merged.select(*keys, "_v.*", F.size("_records").cast("long").alias("revisions")).drop("order")


def segments(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> list[str]:
    """The fewest complete segments that cover all micro-batches from ``first`` to ``last``."""
    found = [tuple(map(int, name.split("-"))) for name in complete_folders(spark, path)]
    chosen, at = [], first
    for start, end in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= at and (last is None or end <= last):
            chosen.append(f"{start}-{end}")
            at = end + 1
    return chosen


def upsert(merged: DataFrame, path: str, keys: list[str], batch: int = 0) -> None:
    """Add the merged rows of micro-batch number ``batch`` to the table at ``path``."""
    spark, schema = merged.sparkSession, merged.schema
    write_once(merged, path, f"{batch}-{batch}")
    width = FAN_IN
    while (batch + 1) % width == 0:
        first = batch + 1 - width
        parts = [name for name in segments(spark, path, first, batch) if name != f"{first}-{batch}"]
        if parts:
            write_once(combine(read_folders(spark, path, parts, schema), keys), path, f"{first}-{batch}")
        width *= FAN_IN


def read_table(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The table at ``path``: one current row per key; ``schema`` is that of the merged rows."""
    parts = segments(spark, path)
    merged = read_folders(spark, path, parts, schema)
    return current_rows(merged if len(parts) == 1 else combine(merged, keys), keys)
