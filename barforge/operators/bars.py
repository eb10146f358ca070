"""OHLCV bars from ticks.

A bar is one symbol (as sent) and one epoch-aligned interval
``[start, start + interval)`` holding at least one tick, labelled by its end.
``open`` and ``close`` are the prices of the ticks with the smallest and the
largest ``(trade_id, price)``; ``high``/``low`` the extreme prices (NaN sorts
above every number, as in Spark's ordering); ``vol`` the summed quantity.

Plan: ticks are hash-partitioned once on the bar and a part of it that the
trade id decides.  That single shuffle serves the record de-duplication, an
aggregate per trade id and one per part of a bar, all without further
exchange; only the parts are shuffled again.  So even a symbol carrying a
third of all trades spreads over every task, and no sort-based aggregate is
needed for the ``(trade_id, price)`` ordering.  Both shuffles have more tasks
where there are more ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.timecols import bar_end

TASK_TICKS = 100_000    # ticks in a task
PARTS = 64              # tasks over which the ticks of one bar can spread

BAR_COLUMNS = ["symbol", "event_ts", "open", "high", "low", "close", "vol"]


def ohlcv_bars(ticks: DataFrame, interval_seconds: int = 1, *, deduplicate: bool = True,
               n_ticks: int = 0) -> DataFrame:
    """Bars of ``interval_seconds`` from ticks (``symbol, price, quantity, trade_id, event_ts``).

    With ``deduplicate`` the input also carries ``topic, partition, offset``
    and a record captured twice counts once; replayed trades (same trade id
    under another offset) still count twice.  Ticks without event time take
    part in no bar.  ``n_ticks``, about how many there are, adds tasks where
    there are many, so that none holds more than ``TASK_TICKS``.
    """
    ids = ["topic", "partition", "offset"] if deduplicate else []
    t = (ticks.where(F.col("event_ts").isNotNull())
         .select(*ids, "symbol", "price", "quantity", "trade_id",
                 bar_end(F.col("event_ts"), interval_seconds).alias("event_ts")))
    # A given number of tasks is kept.  Adaptive execution would merge them by the size of the
    # shuffled rows, of which the hash tables built here take many times as much memory.
    tasks = max(int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_ticks // TASK_TICKS))
    t = t.withColumn("_part", F.pmod(F.xxhash64("trade_id"), F.lit(PARTS)))
    t = t.repartition(tasks, "symbol", "event_ts", "_part")
    if deduplicate:
        t = t.distinct()
    per_trade = (t.groupBy("symbol", "event_ts", "_part", "trade_id")
                 .agg(F.min("price").alias("lo"), F.max("price").alias("hi"),
                      F.sum("quantity").alias("qty")))
    first, last = F.min("trade_id").alias("first"), F.max("trade_id").alias("last")
    parts = (per_trade.groupBy("symbol", "event_ts", "_part")
             .agg(first, last, F.min_by("lo", "trade_id").alias("open"), F.max("hi").alias("high"),
                  F.min("lo").alias("low"), F.max_by("hi", "trade_id").alias("close"), F.sum("qty").alias("vol")))
    return (parts.repartition(tasks, "symbol", "event_ts").groupBy("symbol", "event_ts")
            .agg(F.min_by("open", "first").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "last").alias("close"),
                 F.sum("vol").alias("vol")))
