"""Raw exchange trade frames -> tick fields and tick messages.

A frame is the text the exchange sends on a per-symbol trade stream:
``e`` event type, ``E`` event ms, ``s`` symbol, ``t`` trade id, ``p`` price
and ``q`` quantity (quoted decimal text, sometimes bare numbers), ``T`` trade
ms, ``m`` buyer-is-maker.  Keys differ only by case (``t``/``T``), so the
frame is parsed with the original names and renamed by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.json import STRICT_NUMBERS, is_json_object, parse_flat
from barforge.functions.timecols import millis_to_ts, ts_to_millis

TRADE_COLUMNS = ["frame_id", "symbol", "price", "quantity", "event_time", "trade_time", "trade_id",
                 "is_buyer_maker", "ingest_time"]


def _number(name: str) -> Column:
    """Decimal text, or the text NaN, as a double; else null (a bare cast also takes ``1.5d`` and ``0x1p3``)."""
    text = F.trim(F.col(name))
    return F.when(text.rlike(r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"), text.try_cast("double"))


def normalize_trades(frames: DataFrame) -> DataFrame:
    """One tick row per frame whose payload is a JSON object; nothing parseable dropped.

    Price and quantity become doubles from decimal text or bare numbers (the
    text "NaN" is NaN, unparsable text null); times and the trade id must be
    JSON integers and the maker flag a JSON boolean, else null.
    ``ingest_time`` is the collector's receive time in epoch milliseconds.
    A frame received twice gives two rows.
    """
    base = (frames.select("frame_id", "payload", "recv_ts")
            .where(is_json_object(F.col("payload"))))
    flat = parse_flat(base, F.col("payload"), schemas.TRADE_FRAME, ["frame_id", "recv_ts"],
                      STRICT_NUMBERS, rename=schemas.TRADE_FRAME_RENAMED, quoted="s", checked=True)
    return flat.select(
        "frame_id", "symbol",
        _number("price_text").alias("price"),
        _number("quantity_text").alias("quantity"),
        "event_time", "trade_time", "trade_id", "is_buyer_maker",
        ts_to_millis(F.col("recv_ts")).alias("ingest_time"))


def frame_ticks(trades: DataFrame) -> DataFrame:
    """Normalised trades that carry every required field, with ``event_ts``."""
    ok = F.lit(True)
    for c in ["symbol", "price", "quantity", "trade_time", "trade_id", "is_buyer_maker"]:
        ok = ok & F.col(c).isNotNull()
    return trades.where(ok).withColumn("event_ts", millis_to_ts(F.col("event_time")))


def trade_messages(frames: DataFrame) -> DataFrame:
    """Frames as tick messages: ``frame_id``, key = lower-case stream symbol, JSON value.

    The value holds exactly the eight tick fields; null fields are omitted
    and NaN is written as the string "NaN".
    """
    base = (frames.select("frame_id", "payload", "recv_ts",
                          F.lower(F.substring_index("stream", "@", 1)).alias("key"))
            .where(is_json_object(F.col("payload"))))
    flat = parse_flat(base, F.col("payload"), schemas.TRADE_FRAME, ["frame_id", "recv_ts", "key"],
                      STRICT_NUMBERS, rename=schemas.TRADE_FRAME_RENAMED, quoted="s", checked=True)
    value = F.to_json(F.struct(
        "symbol",
        _number("price_text").alias("price"),
        _number("quantity_text").alias("quantity"),
        "event_time", "trade_time", "trade_id", "is_buyer_maker",
        ts_to_millis(F.col("recv_ts")).alias("ingest_time")))
    return flat.select("frame_id", "key", value.alias("value"))
