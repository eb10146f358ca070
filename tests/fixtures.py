"""Small inputs built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from barforge import schemas

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def tick_json(symbol, price, quantity, event_time, trade_id, maker=True, trade_time=None,
              ingest_time=None, **extra) -> str:
    d = {"symbol": symbol, "price": price, "quantity": quantity, "event_time": event_time,
         "trade_time": event_time if trade_time is None else trade_time, "trade_id": trade_id,
         "is_buyer_maker": maker, "ingest_time": (event_time or 0) + 50 if ingest_time is None else ingest_time}
    d.update(extra)
    return json.dumps({k: v for k, v in d.items() if v is not None or k in extra})


def messages(spark: SparkSession, values: list, topic: str = "raw-ticks", keys: list | None = None,
             start_offset: int = 0, partition: int = 0, broker_ms: list | None = None):
    """Envelope rows for ``values`` (JSON text or None), offsets counting up."""
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys else None
        rows.append((key.encode() if key is not None else None,
                     v.encode() if isinstance(v, str) else v, topic, partition, start_offset + i,
                     ts(broker_ms[i] if broker_ms else T0 + 1000 * i + 100), 0))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def ramp_values(n: int = 40, skip: tuple = ()) -> list[str]:
    """The 40-tick ramp: one tick a second, price 100000 + i, quantity 0.001 (i + 1)."""
    return [tick_json("BTCUSDT", 100000 + i, 0.001 * (i + 1), T0 + 1000 * i, 1000000 + i,
                      maker=(i % 2 == 0)) for i in range(n) if i not in skip]
