"""Forecasts, text formatting and serving views on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.functions.text import two_decimals
from barforge.operators import arima
from barforge.operators import forecast as fc
from barforge.operators import serving as srv

NAN = float("nan")


def _series_df(spark, rows):
    plain = [None if r is None else [float(v) for v in r] for r in rows]
    return spark.createDataFrame(list(enumerate(plain)), "id int, x array<double>")


def test_two_decimals_rounds_the_exact_binary_value(spark):
    values = [0.125, 0.375, 2.675, 1.005, -0.001, 100039.0, 2.5, -12.345, 0.0, 1e-9, 61439.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(two_decimals(F.col("x"))).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_summary_text_cases(spark):
    rows = [("A", 3, 100039.0, [100040.0, 1.0]), ("B", 2, 5.0, [NAN]), ("C", 1, 7.125, None),
            ("D", 0, None, [1.0])]
    df = spark.createDataFrame(rows, "symbol string, n_bars int, close double, forecast_values array<double>")
    got = dict(df.select("symbol", srv.summary_text("symbol", F.col("n_bars") > 0, "close",
                                                     srv.next_forecast())).collect())
    assert got == {"A": "A - Close: 100039.00 | Next Forecast: 100040.00", "B": "B - Close: 5.00",
                   "C": "C - Close: 7.12", "D": "D: Waiting for data..."}


def test_drift_and_guards(spark):
    ramp = [100000.0 + i for i in range(30)]
    df = _series_df(spark, [ramp, None, [1.0] * 9, ramp[:29] + [NAN], [3.0] * 12])
    status, forecast = fc.guarded_drift(F.col("x"), 30, 10)
    got = {r.id: (r.s, r.f) for r in df.select("id", status.alias("s"), forecast.alias("f")).collect()}
    assert got[0][0] == "ok" and got[0][1] == [100029.0 + h for h in range(1, 31)]
    assert got[1] == ("null", [])
    assert got[2][0] == "short" and len(got[2][1]) == 30 and all(math.isnan(v) for v in got[2][1])
    assert got[3][0] == "failed" and all(math.isnan(v) for v in got[3][1])
    assert got[4] == ("ok", [3.0] * 30)


def test_ar1_matches_least_squares_and_flat_history(spark):
    rng = np.random.default_rng(1)
    x = list(np.cumsum(rng.normal(size=30)) + 50)
    df = _series_df(spark, [x, [2.0] * 29 + [5.0]])
    a, b = fc.ar1_coefficients(F.col("x"))
    rows = df.select("id", "x", a.alias("a"), b.alias("b")).select(
        "id", "a", "b", fc.ar1_path(F.col("x"), F.col("a"), F.col("b"), 30).alias("f")).collect()
    got = {r.id: r for r in rows}
    slope, icpt = np.polyfit(x[:-1], x[1:], 1)
    assert math.isclose(got[0].b, slope, rel_tol=1e-9) and math.isclose(got[0].a, icpt, rel_tol=1e-9)
    f, prev = [], x[-1]
    for _ in range(30):
        prev = icpt + slope * prev
        f.append(prev)
    assert np.allclose(got[0].f, f, rtol=1e-9)
    assert got[1].a is None and got[1].b is None and all(math.isnan(v) for v in got[1].f)


def test_kpss_order_matches_numpy_kernel(spark):
    rng = np.random.default_rng(2)
    series = [list(np.cumsum(rng.normal(size=30)) + 100) for _ in range(20)]
    series += [[5.0] * 30, [100 + 0.1 * i for i in range(30)], list(rng.normal(size=30))]
    df = _series_df(spark, series)
    rows = {r.id: r for r in fc.with_diff_order(df, "x").collect()}
    d, eta, _ = arima.choose_d(np.array(series))
    for i in range(len(series)):
        assert rows[i].d == d[i]
        if math.isnan(eta[i]):
            assert rows[i].kpss_level is None
        else:
            assert math.isclose(rows[i].kpss_level, eta[i], rel_tol=1e-9)
    assert rows[len(series) - 3].d == 0 and rows[len(series) - 2].d == 1


def test_auto_arima_laws(spark):
    rng = np.random.default_rng(3)
    line = [100 + 0.1 * i for i in range(30)]
    noisy = list(np.cumsum(rng.normal(size=30)) + 100)
    ar = [10.0]
    for _ in range(29):
        ar.append(3.0 + 0.7 * ar[-1] + rng.normal())
    rows = [[7.25] * 30, line, line[:10] + [math.inf] + line[11:], noisy, ar, None, [1.0] * 5]
    df = _series_df(spark, rows).repartition(3)
    got = {r.id: r.f for r in df.select("id", fc.arima_fit(F.col("x")).alias("f")).collect()}
    assert got[0].forecast == [7.25] * 30
    assert np.allclose(got[1].forecast, [102.9 + 0.1 * h for h in range(1, 31)], rtol=1e-6)
    assert got[2].status == "failed" and all(math.isnan(v) for v in got[2].forecast)
    for i in (3, 4):
        assert got[i].status == "ok" and len(got[i].forecast) == 30
        assert all(math.isfinite(v) for v in got[i].forecast)
    assert got[5].forecast == [] and got[6].status == "short"
    # A row's forecast does not depend on the other rows of its batch.
    alone = _series_df(spark, [ar]).select(fc.arima_fit(F.col("x")).alias("f")).first().f
    assert alone.forecast == got[4].forecast


def test_fixed_order_fits_requested_order():
    rng = np.random.default_rng(4)
    x = np.cumsum(rng.normal(size=(5, 30)), axis=1) + 100
    res = arima.auto_arima(x, 30, fixed=(1, 1, 1))
    assert (res["p"] == 1).all() and (res["d"] == 1).all() and (res["q"] == 1).all()
    assert (res["status"] == "ok").all()


@pytest.fixture()
def views(spark):
    t0 = dt.datetime(2025, 6, 2)
    bars = []
    for i in range(150):  # 150 bars of A; bar 149 also has an older revision
        bars.append(("A", t0 + dt.timedelta(seconds=i), 1.0 * i, t0 + dt.timedelta(seconds=i + 1), 0, i))
    bars.append(("A", t0 + dt.timedelta(seconds=149), -1.0, t0 + dt.timedelta(seconds=100), 0, 999))
    bars.append(("B", t0, 5.0, t0, 0, 1000))
    bv = spark.createDataFrame(bars, "symbol string, t timestamp, close double, timestamp timestamp, "
                                     "partition int, offset bigint")
    bv = bv.select("partition", "offset", "timestamp", "symbol", "t", F.col("close").alias("open"),
                   F.col("close").alias("high"), F.col("close").alias("low"), "close")
    fcs = [("A", t0 + dt.timedelta(seconds=i), [float(i)] * 3, 1, t0 + dt.timedelta(seconds=i), 0, i)
           for i in range(70)]
    fcs.append(("C", t0, [NAN, 1.0], 2, t0, 0, 500))
    fv = spark.createDataFrame(fcs, "symbol string, last_actual_time timestamp, forecast_values array<double>, "
                                    "bar_duration_seconds bigint, timestamp timestamp, partition int, offset bigint")
    return bv, fv


def test_retention_keeps_newest(views):
    bv, fv = views
    rb = srv.recent_bars(bv).where("symbol = 'A'").collect()
    assert len(rb) == 100 and min(r.close for r in rb) == 50.0
    top = [r for r in rb if r.rn == 1][0]
    assert top.close == 149.0  # the revision with the later broker time wins
    rf = srv.recent_forecasts(fv).where("symbol = 'A'").collect()
    assert len(rf) == 60 and {r.rn for r in rf} == set(range(1, 61))


def test_watchlist_rows_and_timeline(spark, views):
    bv, fv = views
    watch = spark.createDataFrame([("A", 1), ("b", 2), ("C", 3), ("Z", 4)], "symbol string, list_pos int")
    snap = srv.symbol_snapshot(srv.recent_bars(bv), srv.recent_forecasts(fv))
    rows = {r.symbol: r for r in srv.watchlist_rows(watch, snap).collect()}
    assert rows["A"].n_bars == 100 and rows["A"].has_forecast
    assert rows["Z"].n_bars == 0 and rows["Z"].last_t is None and not rows["Z"].has_forecast
    lines = dict(srv.summary_lines(srv.watchlist_rows(watch, snap)).collect())
    assert lines["Z"] == "Z: Waiting for data..." and lines["A"].startswith("A - Close: 149.00 | Next")
    tl = srv.forecast_timeline(srv.latest_forecast(srv.recent_forecasts(fv))).where("symbol = 'C'").collect()
    assert [(r.i, r.t - r.target_ts) for r in sorted(tl, key=lambda r: r.i)] == \
        [(0, dt.timedelta(seconds=2)), (1, dt.timedelta(seconds=2))]
    assert math.isnan(sorted(tl, key=lambda r: r.i)[0].value)
