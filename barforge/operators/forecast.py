"""Forecasts of rolling price histories.

Closed-form models (random walk with drift, least-squares AR(1)), the KPSS
choice of the differencing order and the per-row failure guards are built-in
array expressions (higher-order functions), so they run inside Spark's
generated code with no Python.  The automatically selected ARIMA model needs
an iterative fit; it runs as a pandas UDF over Arrow batches, feeding whole
batches to the vectorised kernel in :mod:`barforge.operators.arima`.

Failure is signalled with NaN: a null history gives ``[]``; a history shorter
than the minimum, one holding a non-finite value or a failed fit gives
``horizon`` NaNs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.config import HORIZON, MIN_HISTORY, ship_by_value
from barforge.operators import arima

NAN = float("nan")
FIT_ROWS = 40_000       # histories fitted at once; few at a time take longer each


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _nan_forecast(horizon: int) -> Column:
    return F.array_repeat(F.lit(NAN), horizon)


def drift(x: Column, horizon: int = HORIZON) -> Column:
    """Random walk with drift: x_n + h (x_n - x_1) / (n - 1), h = 1..horizon."""
    first = F.element_at(x, 1)
    last = F.element_at(x, -1)
    slope = (last - first) / (F.size(x) - 1)
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: last + h * slope)


def ar1_coefficients(x: Column) -> tuple[Column, Column]:
    """Least-squares intercept a and slope b of x_t on x_{t-1}; null when x_1..x_{n-1} are equal.

    Written as one ``aggregate`` whose initial value holds the means, so
    they are computed once per row: a column referenced inside a lambda
    would otherwise be recomputed for every element.
    """
    n1 = F.size(x) - 1
    z = F.slice(x, 1, n1)
    y = F.slice(x, 2, n1)
    pairs = F.zip_with(z, y, lambda u, v: F.struct(u.alias("u"), v.alias("v")))
    init = F.struct((_sum(z) / n1).alias("mz"), (_sum(y) / n1).alias("my"),
                    F.lit(0.0).alias("sxy"), F.lit(0.0).alias("sxx"),
                    (F.array_min(z) == F.array_max(z)).alias("flat"))

    def add(acc, pr):
        du = pr["u"] - acc["mz"]
        return F.struct(acc["mz"].alias("mz"), acc["my"].alias("my"),
                        (acc["sxy"] + du * (pr["v"] - acc["my"])).alias("sxy"),
                        (acc["sxx"] + du * du).alias("sxx"), acc["flat"].alias("flat"))

    def finish(acc):
        b = F.when(~acc["flat"], acc["sxy"] / acc["sxx"])
        return F.struct(b.alias("b"), (acc["my"] - b * acc["mz"]).alias("a"))

    fit = F.aggregate(pairs, init, add, finish)
    return fit["a"], fit["b"]


def ar1_path(x: Column, a: Column, b: Column, horizon: int = HORIZON) -> Column:
    """f_1 = a + b x_n, f_h = a + b f_{h-1}; NaNs when a or b is null."""
    # a, b and x_n travel in the accumulator, so they are computed once per
    # row rather than once per step if the optimizer inlines their columns.
    start = F.struct(F.array().cast("array<double>").alias("f"), a.alias("a"), b.alias("b"),
                     F.element_at(x, -1).alias("prev"))

    def step(acc, _):
        nxt = acc["a"] + acc["b"] * acc["prev"]
        return F.struct(F.concat(acc["f"], F.array(nxt)).alias("f"), acc["a"].alias("a"),
                        acc["b"].alias("b"), nxt.alias("prev"))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step, lambda acc: acc["f"])
    return F.when(a.isNotNull() & b.isNotNull(), path).otherwise(_nan_forecast(horizon))


def differences(x: Column) -> Column:
    """First differences x_2 - x_1, ..., x_n - x_{n-1}."""
    return F.transform(F.slice(x, 2, F.size(x) - 1), lambda v, i: v - F.element_at(x, i + 1))


def constant(x: Column) -> Column:
    """All values equal up to a relative tolerance of 1e-9."""
    hi = F.array_max(x)
    lo = F.array_min(x)
    return (hi - lo) <= F.lit(arima.CONST_TOL) * F.greatest(F.abs(hi), F.abs(lo))


def kpss_level(y: Column) -> Column:
    """KPSS level statistic with Bartlett weights and lag floor(3 sqrt(m) / 13).

    One ``aggregate`` pass over the positions builds the demeaned series and
    the partial-sum terms; the mean lives in the initial value, so it is
    computed once per row.  A constant series (s2 = 0) gives null.
    """
    m = F.size(y)
    init = F.struct(y.alias("y"), (_sum(y) / m).alias("mu"), F.array().cast("array<double>").alias("e"),
                    F.lit(0.0).alias("s"), F.lit(0.0).alias("sss"), F.lit(0.0).alias("ee"))

    def add(acc, t):
        v = F.element_at(acc["y"], t) - acc["mu"]
        s_next = acc["s"] + v
        return F.struct(acc["y"].alias("y"), acc["mu"].alias("mu"),
                        F.concat(acc["e"], F.array(v)).alias("e"), s_next.alias("s"),
                        (acc["sss"] + s_next * s_next).alias("sss"), (acc["ee"] + v * v).alias("ee"))

    def finish(acc):
        e = acc["e"]
        n = F.size(e)
        lags = F.floor(F.lit(3.0) * F.sqrt(n) / 13).cast("int")
        long_run = F.aggregate(
            F.sequence(F.lit(1), F.greatest(lags, F.lit(1))), F.lit(0.0),
            lambda tot, k: tot + F.when(k <= lags, (1 - k / (lags + 1)) * _sum(
                F.zip_with(F.slice(e, k + 1, n - k), F.slice(e, 1, n - k), lambda u, v: u * v))
            ).otherwise(0.0))
        s2 = acc["ee"] / n + F.lit(2.0) / n * long_run
        return F.try_divide(acc["sss"], n * n * s2)

    return F.aggregate(F.sequence(F.lit(1), m), init, add, finish)


def with_diff_order(df: DataFrame, col: str) -> DataFrame:
    """Adds ``d`` (0, 1 or 2) by repeated KPSS tests at 5% and ``kpss_level``."""
    crit = F.lit(arima.KPSS_CRITICAL)
    out = (df.withColumn("_y1", differences(F.col(col)))
           .withColumn("_c0", constant(F.col(col)))
           .withColumn("_eta0", kpss_level(F.col(col)))
           .withColumn("_c1", constant(F.col("_y1")))
           .withColumn("_eta1", kpss_level(F.col("_y1"))))
    d = (F.when(F.col("_c0") | (F.col("_eta0") <= crit), 0)
         .when(F.col("_c1") | (F.col("_eta1") <= crit), 1)
         .otherwise(2))
    return (out.withColumn("d", d.cast("int"))
            .withColumn("kpss_level", F.when(~F.col("_c0"), F.col("_eta0")))
            .drop("_y1", "_c0", "_eta0", "_c1", "_eta1"))


def guarded_drift(x: Column, horizon: int = HORIZON, min_history: int = MIN_HISTORY):
    """(status, forecast) with per-row failure isolation around the drift forecast."""
    n = F.size(x)
    bad = F.exists(x, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | v.isNull())
    status = (F.when(x.isNull(), F.lit("null"))
              .when(n < min_history, F.lit("short"))
              .when(bad, F.lit("failed"))
              .otherwise(F.lit("ok")))
    forecast = (F.when(x.isNull(), F.array().cast("array<double>"))
                .when(status == "ok", drift(x, horizon))
                .otherwise(_nan_forecast(horizon)))
    return status, forecast


FIT_TYPE = T.StructType([
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("constant", T.BooleanType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def fit_batch(series: pd.Series, horizon: int, min_history: int, order=None,
              with_constant: bool = True) -> pd.DataFrame:
    """Forecast every history of an Arrow batch; histories are fitted by length group."""
    n = len(series)
    out = {"forecast": [None] * n, "p": [None] * n, "d": [None] * n, "q": [None] * n,
           "constant": [None] * n, "aic": [None] * n, "status": [None] * n}
    groups: dict[int, list[int]] = {}
    for i, v in enumerate(series):
        if v is None:
            out["forecast"][i] = []
            out["status"][i] = "null"
            continue
        if len(v) < min_history:
            out["forecast"][i] = [NAN] * horizon
            out["status"][i] = "short"
            continue
        groups.setdefault(len(v), []).append(i)
    for _, rows in groups.items():
        x = np.array([np.asarray(series.iloc[i], dtype=float) for i in rows], dtype=float)
        res = arima.auto_arima(x, horizon, fixed=order, with_constant=with_constant)
        for j, i in enumerate(rows):
            out["forecast"][i] = res["forecast"][j].tolist()
            out["p"][i] = int(res["p"][j])
            out["d"][i] = int(res["d"][j])
            out["q"][i] = int(res["q"][j])
            out["constant"][i] = bool(res["constant"][j])
            a = res["aic"][j]
            out["aic"][i] = None if not np.isfinite(a) else float(a)
            out["status"][i] = str(res["status"][j])
    return pd.DataFrame(out)


def joined_batches(batches: Iterator[pd.Series], rows: int) -> Iterator[pd.Series]:
    """Neighbouring batches as one, until it has ``rows`` rows or more."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def arima_fit(x: Column, horizon: int = HORIZON, min_history: int = MIN_HISTORY,
              order: tuple[int, int, int] | None = None, with_constant: bool = True) -> Column:
    """Struct column (forecast, p, d, q, constant, aic, status) of an ARIMA fit per row.

    ``order=None`` selects the model automatically; ``order=(p, d, q)`` fits
    that order.  NaN forecast elements are restored after the Arrow round
    trip, which turns them into nulls.
    """
    ship_by_value()

    @F.pandas_udf(FIT_TYPE)
    def fit(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in joined_batches(batches, FIT_ROWS):
            yield fit_batch(series, horizon, min_history, order, with_constant)

    res = fit(x)
    restored = F.transform(res["forecast"], lambda v: F.coalesce(v, F.lit(NAN)))
    return res.withField("forecast", restored)


def spread_for_fitting(df: DataFrame, keys: list[str], partitions: int | None = None, *,
                       n_rows: int = 0) -> DataFrame:
    """Hash-partition rows on ``keys`` into enough tasks to keep every core fitting.

    Feature rows are small, so adaptive execution would otherwise merge them
    into a handful of partitions and serialise the CPU-bound fits; an
    explicit partition count is kept as given.  ``n_rows``, about how many
    there are, adds tasks where there are many, each of about ``FIT_ROWS``.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism * 2, -(-n_rows // FIT_ROWS), 1)
    return df.repartition(n, *keys)
