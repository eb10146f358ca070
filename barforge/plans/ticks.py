"""Jobs over the tick topic: envelopes, parsing, validation, bars, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.config import WINDOW_BARS, prepare_session, run_folder
from barforge.operators import bars as bar_ops
from barforge.operators import features as feature_ops
from barforge.operators import ticks as tick_ops
from barforge.sources.topics import decode_envelope as decode_ops
from barforge.sources.topics import RECORD_ID, distinct_records, read_table, write_topic

TICK_COLUMNS = ["partition", "offset", "symbol", "price", "quantity", "trade_time", "trade_id",
                "is_buyer_maker", "event_ts", "ingest_ts"]


def tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "tick_msgs", spread_on=RECORD_ID)


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value bytes of every tick message as text, with the broker time."""
    m = tick_messages(spark, tables_dir)
    out = distinct_records(decode_ops(m))
    return out.select("partition", "offset", "symbol_key", "json_str", "broker_ts")


def parse_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick message parsed against the eight-field schema, unfiltered."""
    return tick_ops.parse_ticks(tick_messages(spark, tables_dir)).select(*TICK_COLUMNS)


def parse_compact_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick message read against the compact four-field schema, unfiltered."""
    out = tick_ops.parse_compact_ticks(tick_messages(spark, tables_dir))
    return out.drop("topic")


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ticks carrying all six required fields."""
    return tick_ops.valid_ticks(tick_messages(spark, tables_dir)).select(*TICK_COLUMNS)


def tick_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: tick messages that validation drops, with the first reason.

    The rejects are also written as a Parquet table under the checkpoint root.
    """
    rejects = tick_ops.tick_rejects(tick_messages(spark, tables_dir)).drop("topic")
    path = run_folder(spark, "tick-quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks of the watchlist's symbols, matched case-insensitively."""
    ticks = tick_ops.valid_ticks(tick_messages(spark, tables_dir))
    watch = read_table(spark, tables_dir, "watchlist")
    return tick_ops.select_symbols(ticks, watch).select(*TICK_COLUMNS)


def _bars(spark: SparkSession, tables_dir: str, seconds: int) -> DataFrame:
    ticks = tick_ops.valid_ticks(tick_messages(spark, tables_dir), deduplicate=False)
    return bar_ops.ohlcv_bars(ticks, seconds, n_ticks=read_table(spark, tables_dir, "tick_msgs").count())


def ohlcv_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second OHLCV bars per symbol, labelled by bar end."""
    return _bars(spark, tables_dir, 1)


def ohlcv_bars_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol."""
    return _bars(spark, tables_dir, 60)


def ohlcv_bars_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour OHLCV bars per symbol."""
    return _bars(spark, tables_dir, 3600)


def rolling_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every one-second bar, the closes of the 30 seconds ending with it."""
    return feature_ops.rolling_history(_bars(spark, tables_dir, 1), WINDOW_BARS, 1)


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bar closes, moving average and volatility for every full one-second window."""
    return feature_ops.rolling_features(_bars(spark, tables_dir, 1), WINDOW_BARS, 1)


def rolling_features_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bar features over one-minute bars."""
    return feature_ops.rolling_features(_bars(spark, tables_dir, 60), WINDOW_BARS, 60)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second bars as keyed JSON messages (key = symbol, value = the row)."""
    from barforge.operators.messages import encode_bars
    return encode_bars(ohlcv_bars(spark, tables_dir))


def ticks_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid ticks keyed by lower-case symbol, read them back and parse them."""
    ticks = tick_ops.valid_ticks(tick_messages(spark, tables_dir))
    path = run_folder(spark, "raw-ticks")
    write_topic(tick_ops.tick_messages(ticks), path=path)
    back = spark.read.parquet(path)
    return tick_ops.parse_tick_rows(back, ["key"])
