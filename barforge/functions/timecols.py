"""Time arithmetic on epoch numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds that Spark timestamps can hold (years 0001 to 9999).
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; out-of-range values give null."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def ts_to_millis(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def bar_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned interval [start, start + seconds) holding ts."""
    step = seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """ts shifted by a (possibly column-valued) number of seconds."""
    s = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_micros(F.unix_micros(ts) + s.cast("long") * F.lit(1_000_000))


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, e.g. 2025-06-02T01:10:56.000Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
