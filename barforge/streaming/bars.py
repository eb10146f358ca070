"""Bars and rolling features on a tick stream.

Ticks are parsed and validated as in batch, then aggregated into event-time
bars under a watermark (``event_ts`` of earlier micro-batches minus the
delay).  In append mode a bar is emitted once, when the watermark passes its
end; in update mode every micro-batch re-emits the bars it changed.  Ticks of
a bar that the watermark has already closed are dropped; Spark counts them as
``numRowsDroppedByWatermark``.

Features are computed from the final bars of each micro-batch and the few bars
before them that their windows reach back to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.config import WATERMARK_SECONDS, WINDOW_BARS
from barforge.operators import ticks as tick_ops
from barforge.operators.features import rolling_features
from barforge.sources.folders import latest_version, write_once

RECENT = "symbol string, event_ts timestamp, close double"


def stream_ticks(messages: DataFrame) -> DataFrame:
    """Validated ticks of a message stream, with event time (null event times removed)."""
    ticks = tick_ops.valid_ticks(messages, deduplicate=False)
    return ticks.where(F.col("event_ts").isNotNull())


def bar_windows(ticks: DataFrame, interval_seconds: int = 1,
                delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Bars keyed by their window struct (``window, symbol, open..vol``), watermarked."""
    order = F.struct("trade_id", "price")
    return (ticks.withWatermark("event_ts", f"{delay_seconds} seconds")
            .groupBy(F.window("event_ts", f"{interval_seconds} seconds"), "symbol")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("quantity").alias("vol")))


def bars_from_windows(windows: DataFrame) -> DataFrame:
    """Bar rows labelled by the window end."""
    return windows.select("symbol", F.col("window.end").alias("event_ts"),
                          "open", "high", "low", "close", "vol")


def feature_batches(path: str, sink: Callable[[DataFrame, int], None], n: int = WINDOW_BARS,
                    interval_seconds: int = 1) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for final bars that hands the full n-bar windows they close to ``sink``.

    Bars arrive once, when the watermark passes their end, and never before
    earlier ones.  So each micro-batch needs only the bars of the last ``n - 1``
    intervals besides its own, at most ``n - 1`` a symbol.  They are kept in
    ``path``, in a folder for each micro-batch, so that a replayed one finds what
    it had.
    """
    def write(bars: DataFrame, batch: int) -> None:
        before = latest_version(bars.sparkSession, path, RECENT, batch)
        held = before.unionByName(bars.select("symbol", "event_ts", "close")).persist()
        sink(rolling_features(held, n, interval_seconds), batch)
        newest = held.agg(F.max(F.unix_micros("event_ts"))).first()[0] or 0
        recent = F.unix_micros("event_ts") > newest - (n - 1) * interval_seconds * 1_000_000
        write_once(held.where(recent).coalesce(1), path, str(batch))
        held.unpersist()
    return write
