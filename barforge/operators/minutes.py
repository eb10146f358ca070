"""A price for every symbol and minute, silent minutes included.

The last close is carried forward over minutes without a trade.  Time is cut
into blocks; each block of a symbol starts from the last close before it, so a
task holds one block at most, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.config import WINDOW_BARS

BLOCK_MINUTES = 1440
PARTS = 32      # of the symbol list, paired with each block separately


def every_minute(bars: DataFrame, symbols: DataFrame, n: int = WINDOW_BARS) -> DataFrame:
    """``symbol, t, traded, close, past`` for each of ``symbols`` and every minute in which any of them traded.

    ``bars`` are one-minute bars of these symbols.  ``past`` holds the last ``n``
    minutes' closes, oldest first, or null before there are as many.
    """
    closes = bars.select("symbol", F.expr("unix_seconds(event_ts) div 60").alias("_m"), "close")
    block = lambda minute: F.floor(minute / BLOCK_MINUTES).cast("long")
    active = closes.select("_m").distinct().withColumn("_block", block(F.col("_m")))
    # All symbols have a row in every block: an equal join on parts of the list pairs them.
    part = F.pmod(F.xxhash64("symbol"), F.lit(PARTS)).cast("int")
    blocks = active.select("_block").distinct().withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    pairs = blocks.join(symbols.select("symbol", part.alias("_part")), "_part").select("symbol", "_block")

    # A block also covers the n - 1 minutes before it.  What came before those is its carried close.
    before = closes.groupBy("symbol", block(F.col("_m") + n - 1).alias("_block")).agg(F.max_by("close", "_m").alias("_last"))
    earlier = Window.partitionBy("symbol").orderBy("_block").rangeBetween(Window.unboundedPreceding, -1)
    carried = (before.withColumn("_pair", F.lit(False))
               .unionByName(pairs.withColumns({"_last": F.lit(None).cast("double"), "_pair": F.lit(True)}))
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).where("_pair"))
    start = F.col("_block") * BLOCK_MINUTES
    grid = carried.select("symbol", "_block", "_carried",
                          F.explode(F.sequence(start - (n - 1), start + BLOCK_MINUTES - 1)).alias("_m"))
    filled = grid.join(closes, ["symbol", "_m"], "left")
    so_far = Window.partitionBy("symbol", "_block").orderBy("_m")
    filled = filled.withColumns({
        "traded": F.col("close").isNotNull(),
        "close": F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.col("_carried"))})
    past = F.collect_list("close").over(so_far.rowsBetween(-(n - 1), 0))
    rows = filled.withColumn("past", F.when(F.size(past) == n, past)).join(active, ["_m", "_block"], "left_semi")
    return rows.select("symbol", F.timestamp_seconds(F.col("_m") * 60).alias("t"), "traded", "close", "past")
