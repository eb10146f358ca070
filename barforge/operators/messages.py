"""Result messages: bars and features/forecasts encoded for, and decoded from,
their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.json import STRICT_NUMBERS, as_text, is_json_object, parse_flat
from barforge.functions.timecols import iso_millis
from barforge.sources.topics import distinct_records

_BAR_TEXT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("vol", T.DoubleType()),
])

_FORECAST_TEXT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("window_end_time", T.StringType()),
    T.StructField("past_30", T.ArrayType(T.DoubleType())),
    T.StructField("sma_30", T.DoubleType()),
    T.StructField("vol_30", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("bar_duration_seconds", T.LongType()),
])

ENVELOPE_OUT = ["topic", "partition", "offset", "timestamp"]


def _instant(text_col: str):
    """ISO-8601 text (``Z`` or ``+00:00`` offsets) as a timestamp; else null."""
    return F.try_to_timestamp(F.col(text_col))


def encode_bars(bars: DataFrame) -> DataFrame:
    """Bars as keyed messages: key = symbol as sent, value = JSON of the bar.

    ``event_ts`` is written as ISO-8601 UTC text with milliseconds.
    """
    value = F.to_json(F.struct("symbol", iso_millis(F.col("event_ts")).alias("event_ts"),
                               "open", "high", "low", "close", "vol"))
    return bars.select(F.col("symbol").alias("key"), value.alias("value"))


def encode_forecasts(rows: DataFrame) -> DataFrame:
    """Feature/forecast rows as keyed messages: key = symbol, value = JSON of the row."""
    cols = [iso_millis(F.col(c)).alias(c) if dict(rows.dtypes)[c] == "timestamp" else F.col(c)
            for c in rows.columns]
    return rows.select(F.col("symbol").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def decode_bar_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Bar messages as typed bar rows, one per record whose value is a JSON object.

    Revisions of one bar stay separate rows.  Prices must be JSON numbers.
    ``deduplicate=False`` skips removing capture copies (a broker stream
    delivers each offset once).
    """
    text = as_text("value")
    base = messages.select(*ENVELOPE_OUT, text.alias("_text")).where(is_json_object(F.col("_text")))
    flat = parse_flat(base, F.col("_text"), _BAR_TEXT, ENVELOPE_OUT, STRICT_NUMBERS, checked=True)
    out = flat.select(*ENVELOPE_OUT, "symbol", _instant("event_ts").alias("event_ts"),
                      "open", "high", "low", "close", "vol")
    return distinct_records(out) if deduplicate else out


def decode_forecast_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Forecast messages as typed rows; the text "NaN" inside arrays is NaN."""
    text = as_text("value")
    base = messages.select(*ENVELOPE_OUT, text.alias("_text")).where(is_json_object(F.col("_text")))
    flat = parse_flat(base, F.col("_text"), _FORECAST_TEXT, ENVELOPE_OUT, checked=True)
    out = flat.select(*ENVELOPE_OUT, "symbol",
                      _instant("event_ts").alias("event_ts"),
                      _instant("window_end_time").alias("window_end_time"),
                      "past_30", "sma_30", "vol_30", "forecast", "bar_duration_seconds")
    return distinct_records(out) if deduplicate else out


def message_symbols(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Envelope, JSON-object flag and symbol of every record (for routing reports)."""
    text = as_text("value")
    base = messages.select(*ENVELOPE_OUT, text.alias("_text"))
    sym = T.StructType([T.StructField("symbol", T.StringType())])
    flat = parse_flat(base.withColumn("_obj", is_json_object(F.col("_text"))), F.col("_text"),
                      sym, ENVELOPE_OUT + ["_obj"], STRICT_NUMBERS)
    out = flat.select(*ENVELOPE_OUT, F.col("_obj").alias("is_object"), "symbol")
    return distinct_records(out) if deduplicate else out
