"""Jobs over the bar and forecast topics and the watchlist: decoding, routing,
retention and the per-symbol dashboard rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import prepare_session, run_folder
from barforge.operators import merge
from barforge.operators import messages as msg_ops
from barforge.operators import routing
from barforge.operators import serving as srv
from barforge.operators.symbols import watch_symbols
from barforge.sources.topics import RECORD_ID, read_table

BAR_ROW = ["partition", "offset", "timestamp", "symbol", "event_ts", "open", "high", "low",
           "close", "vol"]
FORECAST_ROW = ["partition", "offset", "timestamp", "symbol", "event_ts", "window_end_time",
                "past_30", "sma_30", "vol_30", "forecast", "bar_duration_seconds"]


def _decoded_bars(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    prepare_session(spark)
    records = read_table(spark, tables_dir, "bar_msgs", spread_on=RECORD_ID)
    return msg_ops.decode_bar_messages(records, deduplicate)


def _decoded_forecasts(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    prepare_session(spark)
    records = read_table(spark, tables_dir, "forecast_msgs", spread_on=RECORD_ID)
    return msg_ops.decode_forecast_messages(records, deduplicate)


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def bars_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar messages decoded into typed bar rows (every revision kept)."""
    return _decoded_bars(spark, tables_dir).select(*BAR_ROW)


def forecasts_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast messages decoded into typed feature and forecast rows."""
    return _decoded_forecasts(spark, tables_dir).select(*FORECAST_ROW)


def known_symbols(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    """Bar messages routed to watched symbols, symbol upper-cased."""
    rows = _decoded_bars(spark, tables_dir, deduplicate).select(*BAR_ROW)
    return routing.route_known(rows, _watchlist(spark, tables_dir))


def _routed_forecasts(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    rows = _decoded_forecasts(spark, tables_dir, deduplicate).select(*FORECAST_ROW)
    return routing.route_known(rows, _watchlist(spark, tables_dir))


def rejected_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar and forecast records whose symbol is missing, empty or not watched."""
    prepare_session(spark)
    records = (msg_ops.message_symbols(read_table(spark, tables_dir, "bar_msgs", spread_on=RECORD_ID))
               .unionByName(msg_ops.message_symbols(read_table(spark, tables_dir, "forecast_msgs", spread_on=RECORD_ID))))
    return routing.rejected_records(records, _watchlist(spark, tables_dir))


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Has any bar or forecast of a watched symbol arrived."""
    flags = routing.any_rows(known_symbols(spark, tables_dir), _routed_forecasts(spark, tables_dir),
                             names=["bars_arrived", "forecasts_arrived"])
    return flags.select("bars_arrived", "forecasts_arrived",
                        (F.col("bars_arrived") | F.col("forecasts_arrived")).alias("any_arrived"))


def bar_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed bars projected to the chart view (volume dropped, revisions kept)."""
    return srv.bar_view(known_symbols(spark, tables_dir))


def forecast_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed forecasts projected to values, anchor time and bar duration."""
    return srv.forecast_view(_routed_forecasts(spark, tables_dir))


def recent_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 bars per watched symbol, each in its newest revision."""
    # Only the newest record of a bar is kept, so copies need no removal of their own.
    return srv.recent_bars(srv.bar_view(known_symbols(spark, tables_dir, deduplicate=False)))


def recent_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 60 forecasts per watched symbol, each window in its newest version."""
    return srv.recent_forecasts(srv.forecast_view(_routed_forecasts(spark, tables_dir, deduplicate=False)))


def ordered_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched symbol's retained bars in time order, with their position."""
    return srv.ordered_bars(recent_bars(spark, tables_dir))


def latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest close per watched symbol."""
    return srv.latest_close(recent_bars(spark, tables_dir))


def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest forecast per watched symbol."""
    return srv.latest_forecast(recent_forecasts(spark, tables_dir))


def symbol_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's retained-bar summary paired with its latest forecast, if any."""
    return srv.symbol_snapshot(recent_bars(spark, tables_dir), recent_forecasts(spark, tables_dir))


def watchlist_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per watched symbol, including symbols with no data."""
    watch = watch_symbols(_watchlist(spark, tables_dir))
    return srv.watchlist_rows(watch, symbol_snapshot(spark, tables_dir))


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element of a symbol's latest forecast placed in time."""
    return srv.forecast_timeline(latest_forecast(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual candles then forecast points per watched symbol with bars."""
    return srv.chart_series(recent_bars(spark, tables_dir), forecast_timeline(spark, tables_dir))


def summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary line per watched symbol."""
    return srv.summary_lines(watchlist_rows(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched symbol: retained bar count, latest bar, next forecast value and summary."""
    rows = watchlist_rows(spark, tables_dir)
    has_bars = F.col("n_bars") > 0
    nxt = F.when(has_bars, srv.next_forecast())
    return rows.select(
        "symbol", "n_bars", F.col("last_t").alias("last_bar_ts"), "close",
        nxt.alias("next_forecast"),
        srv.summary_text("symbol", has_bars, "close", srv.next_forecast()).alias("summary"))


def bar_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar topic merged into one current row per (symbol as sent, bar end)."""
    prepare_session(spark)
    records = read_table(spark, tables_dir, "bar_msgs", spread_on=RECORD_ID)
    merged = merge.bar_revisions(msg_ops.decode_bar_messages(records, deduplicate=False))
    path = run_folder(spark, "bar-table")
    merge.upsert(merged, path, merge.BAR_KEY)
    return merge.read_table(spark, path, merge.BAR_KEY, merged.schema)


def forecast_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast messages merged into the newest forecast per (symbol, window time)."""
    prepare_session(spark)
    records = read_table(spark, tables_dir, "forecast_msgs", spread_on=RECORD_ID)
    merged = merge.forecast_revisions(msg_ops.decode_forecast_messages(records, deduplicate=False))
    path = run_folder(spark, "forecast-table")
    merge.upsert(merged, path, merge.FORECAST_KEY)
    return merge.read_table(spark, path, merge.FORECAST_KEY, merged.schema).drop("revisions")
