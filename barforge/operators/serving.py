"""Serving views: what a dashboard shows per watched symbol.

Inputs are decoded bar and forecast messages routed to watched symbols.  A
bar can arrive several times (update-mode revisions) and a forecast window
twice; the newest record wins, newest meaning the greatest
``(timestamp, partition, offset)``.  Retention keeps the newest N rows per
symbol with ``row_number() <= N``, which Spark plans as a per-partition
top-N before the shuffle, so no symbol's full history ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.config import RECENT_BARS, RECENT_FORECASTS
from barforge.functions.text import two_decimals
from barforge.functions.timecols import plus_seconds


def _newest():
    return F.struct("timestamp", "partition", "offset")


def bar_view(routed_bars: DataFrame) -> DataFrame:
    """Chart view of routed bars: envelope, symbol, t, open, high, low, close (no volume)."""
    return (routed_bars.where(F.col("event_ts").isNotNull())
            .select("partition", "offset", "timestamp", "symbol", F.col("event_ts").alias("t"),
                    "open", "high", "low", "close"))


def forecast_view(routed_forecasts: DataFrame) -> DataFrame:
    """View of routed forecasts: values, anchor time and bar duration (1 s when absent)."""
    return routed_forecasts.select(
        "partition", "offset", "timestamp", "symbol",
        F.col("forecast").alias("forecast_values"),
        F.coalesce("event_ts", "window_end_time").alias("last_actual_time"),
        F.coalesce(F.col("bar_duration_seconds"), F.lit(1).cast("long")).alias("bar_duration_seconds"))


def newest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the record with the greatest (timestamp, partition, offset)."""
    newest = F.max_by(F.struct(*values), _newest()).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def keep_latest(rows: DataFrame, time_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the latest ``time_col`` per symbol, ``rn`` = 1 for the latest."""
    w = Window.partitionBy("symbol").orderBy(F.col(time_col).desc())
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def recent_bars(view: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """Newest revision of each bar, then the ``n`` latest bars per symbol.

    On a stream, ranking functions are not available; the same retention is
    kept as bounded keyed state instead (each micro-batch emits the retained
    set of every symbol it touched).
    """
    if view.isStreaming:
        from barforge.streaming.state import retain_recent_bars
        return retain_recent_bars(view, n)
    bars = newest_per_key(view, ["symbol", "t"], ["open", "high", "low", "close"])
    return keep_latest(bars, "t", n).select("symbol", "t", "open", "high", "low", "close", "rn")


def recent_forecasts(view: DataFrame, n: int = RECENT_FORECASTS) -> DataFrame:
    """Newest version of each forecast window, then the ``n`` latest per symbol.

    On a stream the retention is kept as bounded keyed state, as in
    :func:`recent_bars`.
    """
    if view.isStreaming:
        from barforge.streaming.state import retain_recent_forecasts
        return retain_recent_forecasts(view, n)
    rows = view.where(F.col("last_actual_time").isNotNull())
    latest = newest_per_key(rows, ["symbol", "last_actual_time"],
                            ["forecast_values", "bar_duration_seconds"])
    return keep_latest(latest, "last_actual_time", n).select(
        "symbol", "last_actual_time", "forecast_values", "bar_duration_seconds", "rn")


def ordered_bars(recent: DataFrame) -> DataFrame:
    """Retained bars in time order with their 1-based position per symbol."""
    count = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return (recent.select("symbol", "t", "open", "high", "low", "close",
                          (count - F.col("rn") + 1).cast("int").alias("pos"))
            .orderBy("symbol", "t"))


def latest_close(recent: DataFrame) -> DataFrame:
    """t and close of each symbol's latest retained bar."""
    return recent.where(F.col("rn") == 1).select("symbol", "t", "close")


def latest_forecast(recent: DataFrame) -> DataFrame:
    """Each symbol's latest retained forecast."""
    return (recent.where(F.col("rn") == 1)
            .select("symbol", "last_actual_time", "forecast_values", "bar_duration_seconds"))


def symbol_snapshot(recent_b: DataFrame, recent_f: DataFrame) -> DataFrame:
    """Per symbol with bars: bar count, latest bar, and its latest forecast if any."""
    bars = (recent_b.groupBy("symbol")
            .agg(F.count(F.lit(1)).cast("int").alias("n_bars"),
                 F.min_by(F.struct("t", "close"), "rn").alias("_last"))
            .select("symbol", "n_bars", F.col("_last.t").alias("last_t"),
                    F.col("_last.close").alias("close")))
    fc = latest_forecast(recent_f).select(
        "symbol", F.col("last_actual_time").alias("forecast_time"), "forecast_values",
        "bar_duration_seconds")
    return bars.join(fc, "symbol", "left")


def watchlist_rows(watch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per watched symbol (``symbol, list_pos``), with data or not."""
    out = watch.join(snapshot, "symbol", "left")
    return out.select(
        "symbol", "list_pos",
        F.coalesce("n_bars", F.lit(0)).cast("int").alias("n_bars"),
        "last_t", "close", "forecast_time", "forecast_values", "bar_duration_seconds",
        F.col("forecast_values").isNotNull().alias("has_forecast"))


def forecast_timeline(latest: DataFrame) -> DataFrame:
    """Each forecast element placed in time: anchor + (i + 1) bar durations.

    ``target_ts`` is one bar earlier: the anchor is labelled one bar after
    the last bar it saw, so step i really forecasts the bar ending then.
    """
    exploded = latest.select("symbol", "last_actual_time", "bar_duration_seconds",
                             F.posexplode("forecast_values").alias("i", "value"))
    t = plus_seconds(F.col("last_actual_time"), (F.col("i") + 1) * F.col("bar_duration_seconds"))
    return exploded.select(
        "symbol", F.col("i").cast("int").alias("i"), t.alias("t"),
        plus_seconds(t, -F.col("bar_duration_seconds")).alias("target_ts"), "value")


def chart_series(recent: DataFrame, timeline: DataFrame) -> DataFrame:
    """Candles with their direction, then forecast points, for symbols with bars."""
    direction = (F.when(F.col("close") > F.col("open"), 1)
                 .when(F.col("close") < F.col("open"), -1)
                 .when(F.col("close") == F.col("open"), 0))
    actual = recent.select("symbol", F.lit("Actual").alias("series"), "t", "open", "high", "low",
                           "close", direction.cast("int").alias("direction"),
                           F.lit(None).cast("double").alias("value"))
    with_bars = recent.select("symbol").distinct()
    points = timeline.join(with_bars, "symbol", "left_semi").select(
        "symbol", F.lit("Forecast").alias("series"), "t",
        *[F.lit(None).cast("double").alias(c) for c in ["open", "high", "low", "close"]],
        F.lit(None).cast("int").alias("direction"), "value")
    return actual.unionByName(points)


def next_forecast(values_col: str = "forecast_values"):
    """First forecast element, null when missing, empty, null or NaN."""
    first = F.get(F.col(values_col), 0)
    return F.when(~F.isnan(first), first)


def summary_text(symbol: str, has_bars, close: str, nxt) -> object:
    """'SYM - Close: C[ | Next Forecast: F]', or 'SYM: Waiting for data...' without bars."""
    head = F.concat(F.col(symbol), F.lit(" - Close: "), _fmt(F.col(close)))
    tail = F.when(nxt.isNotNull(), F.concat(F.lit(" | Next Forecast: "), _fmt(nxt))).otherwise(F.lit(""))
    return F.when(has_bars, F.concat(head, tail)).otherwise(
        F.concat(F.col(symbol), F.lit(": Waiting for data...")))


def _fmt(x):
    """Two decimals as C's %.2f writes them, "nan"/"inf" for non-finite values."""
    return (F.when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(two_decimals(x)))


def summary_lines(rows: DataFrame) -> DataFrame:
    """One summary line per watchlist row."""
    return rows.select("symbol", summary_text("symbol", F.col("n_bars") > 0, "close",
                                              next_forecast()).alias("summary"))
