"""Symbol lists: normalising a watchlist and joining against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest list joined as a broadcast side; longer lists use a shuffle join.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the list is unexpectedly large; beyond the bound the join falls back
    to a regular shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def watch_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct non-empty upper-cased watchlist symbols (not trimmed).

    Entries that differ only in case collapse to one row; ``list_pos`` is the
    smallest position among them.
    """
    return (watchlist
            .select(F.upper("symbol").alias("symbol"), "list_pos")
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .groupBy("symbol").agg(F.min("list_pos").alias("list_pos")))


def watch_side(watchlist: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Watched symbols as a join side: broadcast when the list is within the bound.

    The bound is checked on the raw list (at most ``max_rows + 1`` rows read,
    no shuffle); the distinct symbols can only be fewer.
    """
    symbols = watch_symbols(watchlist)
    n = watchlist.limit(max_rows + 1).count()
    return F.broadcast(symbols) if n <= max_rows else symbols
