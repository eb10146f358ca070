"""Tick messages: parse, validate, quarantine, select and encode.

Input of every function here is a DataFrame with the topic envelope columns
(``key, value, topic, partition, offset, timestamp``).  Outputs keep ``topic``
so that callers can still tell records of different topics apart; the plan
layer drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.json import STRICT_NUMBERS, as_text, is_json_object, parse_flat
from barforge.functions.timecols import millis_to_ts, ts_to_millis
from barforge.operators.symbols import MAX_BROADCAST_ROWS
from barforge.sources.topics import distinct_records

# Fields a tick must carry to be valid, in the order rejects report them.
REQUIRED = ["symbol", "price", "quantity", "trade_time", "trade_id", "is_buyer_maker"]

PARSED_COLUMNS = ["topic", "partition", "offset", "symbol", "price", "quantity", "trade_time",
                  "trade_id", "is_buyer_maker", "event_ts", "ingest_ts"]


def parse_tick_rows(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Tick values of ``messages`` parsed beside the ``keep`` columns, copies kept."""
    flat = parse_flat(messages, as_text("value"), schemas.TICK_WIRE, keep, STRICT_NUMBERS)
    return flat.select(*keep, "symbol", "price", "quantity", "trade_time", "trade_id",
                       "is_buyer_maker",
                       millis_to_ts(F.col("event_time")).alias("event_ts"),
                       millis_to_ts(F.col("ingest_time")).alias("ingest_ts"))


def _parsed(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    keep = ["topic", "partition", "offset"] + (extra or [])
    flat = parse_flat(messages, as_text("value"), schemas.TICK_WIRE, keep, STRICT_NUMBERS)
    return flat.select(*keep, "symbol", "price", "quantity", "trade_time", "trade_id",
                       "is_buyer_maker",
                       millis_to_ts(F.col("event_time")).alias("event_ts"),
                       millis_to_ts(F.col("ingest_time")).alias("ingest_ts"))


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Every tick message parsed against the eight-field schema, one row per record.

    Numbers must be JSON numbers and flags JSON booleans; a quoted number or
    the text "true" gives null.  Epoch milliseconds become timestamps.
    Nothing is filtered.
    """
    return distinct_records(_parsed(messages))


def _all_present() -> Column:
    cond = F.lit(True)
    for name in REQUIRED:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_ticks(messages: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """Parsed ticks with symbol, price, quantity, trade time, trade id and maker flag.

    Nothing else is checked: empty or unknown symbols, non-positive prices, a
    missing event time and replayed trades all pass.  The filter runs before
    the de-duplication so that the shuffle carries valid ticks only.  With
    ``deduplicate=False`` copies of a record are left for a later operator
    (the bar aggregate) to remove within its own shuffle.
    """
    valid = _parsed(messages).where(_all_present())
    return distinct_records(valid) if deduplicate else valid


def tick_rejects(messages: DataFrame) -> DataFrame:
    """Messages that validation drops, with the first reason, as a quarantine.

    Reasons: ``null_value``, ``not_json`` (not a JSON object), then
    ``missing_<field>`` for the first absent required field.
    """
    text = as_text("value")
    base = messages.select("topic", "partition", "offset", "value",
                           text.alias("raw"), is_json_object(text).alias("_obj"))
    flat = _parsed(base, ["raw", "_obj", "value"])
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(~F.col("_obj"), F.lit("not_json"))
    for name in REQUIRED:
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing_{name}"))
    out = flat.select("topic", "partition", "offset", reason.alias("reason"), "raw")
    return distinct_records(out.where(F.col("reason").isNotNull()))


def parse_compact_ticks(messages: DataFrame) -> DataFrame:
    """Tick messages read against the compact four-field test schema, unfiltered."""
    keep = ["topic", "partition", "offset", "symbol_key", "broker_ts"]
    base = messages.select("topic", "partition", "offset", "value",
                           F.col("key").cast("string").alias("symbol_key"),
                           F.col("timestamp").alias("broker_ts"))
    flat = parse_flat(base, as_text("value"), schemas.COMPACT_TICK, keep, STRICT_NUMBERS)
    out = flat.select("topic", "partition", "offset", "symbol_key", "symbol", "price", "quantity",
                      "timestamp", millis_to_ts(F.col("timestamp")).alias("event_ts"), "broker_ts")
    return distinct_records(out)


def select_symbols(ticks: DataFrame, symbols: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Ticks whose upper-cased symbol is one of ``symbols`` (upper-cased, untrimmed).

    ``symbols`` is a small list (a watchlist or a user's selection); it is
    de-duplicated and, when its size is within the broadcast bound, joined as
    the broadcast side of a semi join.
    """
    n = symbols.limit(MAX_BROADCAST_ROWS + 1).count()
    wanted = (symbols.select(F.upper(F.col(symbol_col)).alias("_sym"))
              .where(F.col("_sym").isNotNull() & (F.col("_sym") != "")).distinct())
    if n <= MAX_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return ticks.join(wanted, F.upper(ticks["symbol"]) == wanted["_sym"], "left_semi")


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Valid ticks as keyed wire messages: key = lower-case symbol, value = JSON.

    The value carries the eight wire fields; event and ingest times go back
    to epoch milliseconds (a null event time is omitted).
    """
    value = F.to_json(F.struct(
        "symbol", "price", "quantity",
        ts_to_millis(F.col("event_ts")).alias("event_time"),
        "trade_time", "trade_id", "is_buyer_maker",
        ts_to_millis(F.col("ingest_ts")).alias("ingest_time"),
    ))
    return ticks.select(F.lower("symbol").alias("key"), value.alias("value"))
