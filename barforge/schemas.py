"""Record schemas of the pipeline, declared once and shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Message envelope as a broker (or a capture of it) delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Eight-field tick as published on the tick topic.
TICK_WIRE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("ingest_time", T.LongType()),
])

# Four-field tick used by test publishers and the start-up message.
COMPACT_TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# Exchange trade frame fields as sent.  Keys differ only by case ("t" is the
# trade id, "T" the trade time), so the frame is parsed with these names and
# then renamed by position.  Price and quantity are read as text because the
# exchange sends them quoted (and sometimes bare).
TRADE_FRAME = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("E", T.LongType()),
    T.StructField("T", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("m", T.BooleanType()),
])
TRADE_FRAME_RENAMED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("quantity_text", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
])

# One OHLCV bar; event_ts is the bar end.
BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("vol", T.DoubleType()),
])

# Feature-and-forecast message as published on the forecast topic.
FORECAST_MSG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("window_end_time", T.TimestampType()),
    T.StructField("past_30", T.ArrayType(T.DoubleType())),
    T.StructField("sma_30", T.DoubleType()),
    T.StructField("vol_30", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("bar_duration_seconds", T.LongType()),
])
