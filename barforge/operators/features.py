"""Rolling price histories and features over bars.

For a bar ending at ``B`` the history holds the closes of the same symbol's
bars ending in ``[B - (n - 1) * interval, B]``, oldest first.  A window is
full when all ``n`` bars exist; a missing bar (a second without trades)
suppresses every window covering it, because the frame is a *range* over bar
time and never bridges gaps.  Features are labelled as the live pipeline
labels them: ``event_ts = last_bar_ts + interval``.

Plan: a window partitioned by symbol alone would put a busy symbol's whole
history into one task.  Bars are instead grouped into blocks of
``block_bars`` intervals per symbol; each block also receives copies of the
previous block's last ``n - 1`` intervals as context, the window runs per
``(symbol, block)``, and context rows are dropped afterwards.  Task size is
then bounded by the block length, whatever the skew or the span of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.timecols import plus_seconds

DEFAULT_BLOCK_BARS = 3600


def _blocked(bars: DataFrame, interval_seconds: int, n: int, block_bars: int) -> DataFrame:
    step_us = interval_seconds * 1_000_000
    block_us = block_bars * step_us
    us = F.unix_micros("event_ts")
    own = F.floor(us / F.lit(block_us)).cast("long")
    # Bars in the last n - 1 intervals of a block are also context for the next block.
    tail = (us - own * F.lit(block_us)) > F.lit(block_us - n * step_us)
    blocks = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    return (bars.select("symbol", "event_ts", "close", us.alias("_us"), own.alias("_own"),
                        F.explode(blocks).alias("_block")))


def rolling_history(bars: DataFrame, n: int = 30, interval_seconds: int = 1,
                    block_bars: int = DEFAULT_BLOCK_BARS) -> DataFrame:
    """For every bar, the closes of its window (partial windows included).

    Columns: ``symbol, event_ts, last_bar_ts, history, n``.
    """
    if block_bars < n:
        raise ValueError("block_bars must be at least the window length")
    step_us = interval_seconds * 1_000_000
    b = _blocked(bars, interval_seconds, n, block_bars)
    w = (Window.partitionBy("symbol", "_block").orderBy("_us")
         .rangeBetween(-(n - 1) * step_us, 0))
    pts = F.collect_list(F.struct(F.col("_us"), F.col("close"))).over(w)
    out = (b.select("symbol", "event_ts", "_own", "_block", F.array_sort(pts).alias("_pts"))
           .where(F.col("_own") == F.col("_block")))
    history = F.transform("_pts", lambda p: p["close"])
    return out.select(
        "symbol",
        plus_seconds(F.col("event_ts"), interval_seconds).alias("event_ts"),
        F.col("event_ts").alias("last_bar_ts"),
        history.alias("history"),
        F.size("_pts").alias("n"),
    )


def rolling_features(bars: DataFrame, n: int = 30, interval_seconds: int = 1,
                     block_bars: int = DEFAULT_BLOCK_BARS, delay_seconds: int = 5) -> DataFrame:
    """Full windows only: the ``n`` closes, their mean and sample standard deviation.

    Columns: ``symbol, event_ts, last_bar_ts, past_{n}, sma_{n}, vol_{n}``.
    On a streaming DataFrame of bar rows the same result is computed as a
    sliding event-time window over the bar ends under a watermark of
    ``delay_seconds`` (each full window emitted once, when closed).
    """
    if bars.isStreaming:
        return _streaming_features(bars, n, interval_seconds, delay_seconds)
    if block_bars < n:
        raise ValueError("block_bars must be at least the window length")
    step_us = interval_seconds * 1_000_000
    b = _blocked(bars, interval_seconds, n, block_bars)
    w = (Window.partitionBy("symbol", "_block").orderBy("_us")
         .rangeBetween(-(n - 1) * step_us, 0))
    out = (b.select("symbol", "event_ts", "_own", "_block",
                    F.collect_list(F.struct(F.col("_us"), F.col("close"))).over(w).alias("_pts"),
                    F.avg("close").over(w).alias("_sma"),
                    F.stddev_samp("close").over(w).alias("_vol"))
           .where((F.col("_own") == F.col("_block")) & (F.size("_pts") == n)))
    return out.select(
        "symbol",
        plus_seconds(F.col("event_ts"), interval_seconds).alias("event_ts"),
        F.col("event_ts").alias("last_bar_ts"),
        F.transform(F.array_sort("_pts"), lambda p: p["close"]).alias(f"past_{n}"),
        F.col("_sma").alias(f"sma_{n}"),
        F.col("_vol").alias(f"vol_{n}"),
    )


def _streaming_features(bars: DataFrame, n: int, interval_seconds: int, delay_seconds: int) -> DataFrame:
    """Sliding windows of ``n`` intervals over streamed bar ends.

    A window ``[a, a + n * interval)`` holds the bars ending at ``a`` ..
    ``a + (n - 1) * interval``, so its last bar ends one interval before the
    window end, and the window end is the feature label.
    """
    span = f"{n * interval_seconds} seconds"
    step = f"{interval_seconds} seconds"
    agg = (bars.withWatermark("event_ts", f"{delay_seconds} seconds")
           .groupBy(F.window("event_ts", span, step).alias("fw"), "symbol")
           .agg(F.collect_list(F.struct(F.col("event_ts").alias("t"), "close")).alias("_pts"),
                F.avg("close").alias("_sma"), F.stddev_samp("close").alias("_vol")))
    return (agg.where(F.size("_pts") == n).select(
        "symbol", F.col("fw.end").alias("event_ts"),
        plus_seconds(F.col("fw.end"), -interval_seconds).alias("last_bar_ts"),
        F.transform(F.array_sort("_pts"), lambda p: p["close"]).alias(f"past_{n}"),
        F.col("_sma").alias(f"sma_{n}"), F.col("_vol").alias(f"vol_{n}")))
