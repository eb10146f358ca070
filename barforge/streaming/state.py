"""Bounded per-symbol retention on result streams (``applyInPandasWithState``).

State per symbol holds at most N rows: for each time key the newest record
(greatest ``(timestamp, partition, offset)``), and only the N latest time
keys.  A record for a time older than the N-th latest can never re-enter the
retained set, so it is dropped on arrival.  Each group's new rows are merged
chunk by chunk, which keeps a task's memory bounded by N plus one Arrow
batch, however busy the symbol is.  Every micro-batch emits the full
retained set of each symbol that received rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barforge.config import RECENT_BARS, RECENT_FORECASTS, ship_by_value

ORDER = ["ord_ts", "ord_part", "ord_off"]


def _to_us(s: pd.Series) -> np.ndarray:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s.values.astype("datetime64[us]").astype("int64")


def _plain(v):
    """State values as plain Python objects (lists, floats, ints) for pickling."""
    if isinstance(v, np.ndarray):
        return v.tolist()
    if isinstance(v, np.generic):
        return v.item()
    return v


def _merge(kept: pd.DataFrame, new: pd.DataFrame, n: int) -> pd.DataFrame:
    both = pd.concat([kept, new], ignore_index=True) if len(kept) else new
    both = both.sort_values(["t_us"] + ORDER, kind="mergesort")
    newest = both.drop_duplicates("t_us", keep="last")
    return newest.nlargest(n, "t_us", keep="first") if len(newest) > n else newest


def _retainer(value_cols: list[str], n: int):
    state_cols = ["t_us"] + ORDER + value_cols

    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            (packed,) = state.get
            kept = pd.DataFrame({c: list(v) for c, v in zip(state_cols, packed)})
        else:
            kept = pd.DataFrame({c: [] for c in state_cols})
        for chunk in chunks:
            new = pd.DataFrame({
                "t_us": _to_us(chunk["t"]),
                "ord_ts": _to_us(chunk["timestamp"]),
                "ord_part": chunk["partition"].astype("int64").values,
                "ord_off": chunk["offset"].astype("int64").values,
            })
            for c in value_cols:
                new[c] = chunk[c].values
            if len(kept) >= n:
                new = new[new["t_us"] >= kept["t_us"].min()]
            kept = _merge(kept, new, n)
        kept = kept.sort_values("t_us", ascending=False)
        state.update(([[_plain(v) for v in kept[c]] for c in state_cols],))
        out = pd.DataFrame({"symbol": [key[0]] * len(kept)})
        out["t"] = pd.to_datetime(kept["t_us"].astype("int64").values, unit="us")
        for c in value_cols:
            out[c] = list(kept[c])
        out["rn"] = np.arange(1, len(kept) + 1, dtype="int32")
        yield out

    return step


def _partition_top(n: int):
    """mapInPandas function: per input partition, each symbol's candidates only.

    Keeps, per symbol, the newest record of each time key and only the ``n``
    latest time keys.  Any row of the final retained set survives: a time
    among a symbol's ``n`` latest overall is among the ``n`` latest of every
    partition holding it, and its newest record is kept where it occurs.
    Memory is bounded by ``n`` rows per symbol plus one Arrow batch.
    """
    order = ["t", "timestamp", "partition", "offset"]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            both = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            both = both.sort_values(["symbol"] + order, kind="mergesort")
            both = both.drop_duplicates(["symbol", "t"], keep="last")
            kept = both.groupby("symbol", sort=False, group_keys=False).tail(n)
        if kept is not None and len(kept):
            yield kept

    return reduce


def retain_latest(rows: DataFrame, value_cols: list[str], value_types: str, n: int,
                  time_col: str, time_name: str) -> DataFrame:
    """Keep each symbol's ``n`` latest ``time_col`` rows, newest revision each, as keyed state."""
    staged = rows.select("symbol", F.col(time_col).alias("t"), "timestamp", "partition", "offset",
                         *value_cols)
    state_fields = ", ".join(["t_us array<bigint>", "ord_ts array<bigint>", "ord_part array<bigint>",
                              "ord_off array<bigint>"] +
                             [f"{c} array<{t}>" for c, t in zip(value_cols, value_types.split(";"))])
    out_fields = ", ".join(["symbol string", "t timestamp"] +
                           [f"{c} {t}" for c, t in zip(value_cols, value_types.split(";"))] +
                           ["rn int"])
    state_schema = f"packed struct<{state_fields}>"
    ship_by_value()
    # Pre-reduce each input partition before the shuffle, so a symbol carrying
    # a large share of the stream sends at most n rows per partition to its task.
    staged = staged.mapInPandas(_partition_top(n), staged.schema)
    result = staged.groupBy("symbol").applyInPandasWithState(
        _retainer(value_cols, n), out_fields, state_schema, "update", GroupStateTimeout.NoTimeout)
    return result.withColumnRenamed("t", time_name)


def retain_recent_bars(view: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """Stream of retained bar snapshots per symbol from a routed bar-view stream."""
    return retain_latest(view, ["open", "high", "low", "close"], "double;double;double;double",
                         n, "t", "t")


def retain_recent_forecasts(view: DataFrame, n: int = RECENT_FORECASTS) -> DataFrame:
    """Stream of retained forecast snapshots per symbol from a forecast-view stream."""
    rows = view.where(F.col("last_actual_time").isNotNull())
    return retain_latest(rows, ["forecast_values", "bar_duration_seconds"], "array<double>;bigint",
                         n, "last_actual_time", "last_actual_time")


RETAINED = ("kind string, symbol string, t timestamp, open double, high double, low double, close double, "
            "forecast_values array<double>, bar_duration_seconds bigint, rn int")


def retain_results(bars: DataFrame, forecasts: DataFrame, n_bars: int = RECENT_BARS,
                   n_forecasts: int = RECENT_FORECASTS) -> DataFrame:
    """Both result topics in one stream of retained rows, so that a micro-batch updates both alike.

    Takes routed bar and forecast views.  Emits, for every kind (``bar`` or
    ``forecast``) and symbol that got rows, all rows retained, ``rn`` = 1 for the latest.
    """
    order = ["timestamp", "partition", "offset"]
    prices, values = ["open", "high", "low", "close"], ["forecast_values", "bar_duration_seconds"]
    rows = bars.select(F.concat(F.lit("bar|"), "symbol").alias("symbol"), "t", *order, *prices,
                       F.array().cast("array<double>").alias(values[0]), F.lit(0).cast("long").alias(values[1]))
    rows = rows.unionByName(
        forecasts.where(F.col("last_actual_time").isNotNull())
        .select(F.concat(F.lit("forecast|"), "symbol").alias("symbol"), F.col("last_actual_time").alias("t"), *order,
                *[F.lit(None).cast("double").alias(c) for c in prices], *values))
    kept = retain_latest(rows, prices + values, "double;double;double;double;array<double>;bigint",
                         max(n_bars, n_forecasts), "t", "t")
    kind = F.substring_index("symbol", "|", 1)
    is_forecast = kind == "forecast"
    return kept.where(F.col("rn") <= F.when(is_forecast, n_forecasts).otherwise(n_bars)).select(
        kind.alias("kind"), F.expr("substring(symbol, instr(symbol, '|') + 1)").alias("symbol"), "t", *prices,
        F.when(is_forecast, F.transform(values[0], lambda v: F.coalesce(v, F.lit(float("nan"))))).alias(values[0]),
        F.when(is_forecast, F.col(values[1])).alias(values[1]), "rn")
