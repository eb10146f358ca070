"""Routing of result messages to watched symbols, and reports of the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.symbols import watch_side


def route_known(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose upper-cased symbol (untrimmed) is a watched symbol, symbol upper-cased.

    Null and empty symbols never match; every revision is kept.
    """
    watch = watch_side(watchlist).select(F.col("symbol").alias("_w"))
    cols = [F.upper("symbol").alias("symbol") if c == "symbol" else F.col(c) for c in rows.columns]
    return (rows.join(watch, F.upper(rows["symbol"]) == watch["_w"], "left_semi").select(*cols))


def rejected_records(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Records (``topic, partition, offset, is_object, symbol``) not routed to a watched symbol.

    reason: ``not_json`` (null or not a JSON object), ``missing`` (no symbol),
    ``empty`` (empty symbol) or ``unknown`` (not on the watchlist).
    """
    watch = watch_side(watchlist).select(F.col("symbol").alias("_w"))
    joined = records.join(watch, F.upper(records["symbol"]) == watch["_w"], "left")
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("symbol").isNull(), F.lit("missing"))
              .when(F.col("symbol") == "", F.lit("empty"))
              .when(F.col("_w").isNull(), F.lit("unknown")))
    return (joined.select("topic", "partition", "offset",
                          F.when(F.col("is_object"), F.col("symbol")).alias("symbol"),
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def any_rows(*frames: DataFrame, names: list[str]) -> DataFrame:
    """One row of booleans: does each frame hold at least one row.

    Each input is cut to one row before the union, so the check reads little
    more than the first matching record of each input.
    """
    tagged = None
    for name, df in zip(names, frames):
        one = df.limit(1).select(F.lit(name).alias("_src"))
        tagged = one if tagged is None else tagged.unionByName(one)
    return tagged.agg(*[(F.count(F.when(F.col("_src") == n, 1)) > 0).alias(n) for n in names])
