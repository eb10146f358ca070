"""Corrections, forecast scores and carried minutes against plain Python over the same stored rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from barforge.config import run_folder
from barforge.operators import forecast, merge, messages, minutes, quality
from barforge.plans import forecasts, monitoring, serving, ticks
from barforge.sources.live import Topic
from barforge.sources.topics import read_table
from tests import fixtures
from tests.conftest import data_dir

SECOND = dt.timedelta(seconds=1)
VALUES = ("open", "high", "low", "close", "vol")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def closes(spark, folder):
    return {(r.symbol, r.event_ts): r.close for r in ticks.ohlcv_bars(spark, folder).collect() if math.isfinite(r.close)}


def test_corrections_leave_nothing_to_correct(spark, folder):
    made = {(r.symbol, r.event_ts): r for r in ticks.ohlcv_bars(spark, folder).collect()}
    held = {(r.symbol, r.event_ts): r for r in serving.bar_table_merge(spark, folder).collect()}
    near = lambda a, b: a == b or (None not in (a, b) and abs(a - b) <= 1e-9 * max(abs(a), abs(b)))
    want = {k: "changed" if k in held else "missing" for k, r in made.items()
            if k not in held or not all(near(r[v], held[k][v]) for v in VALUES)}
    got = monitoring.bar_corrections(spark, folder).collect()
    assert want and {(r.symbol, r.event_ts): r.reason for r in got} == want
    assert all(r[v] == made[r.symbol, r.event_ts][v] for r in got for v in VALUES)

    topic = Topic("ohlcv-ticks", run_folder(spark, "corrected"))
    topic.publish(messages.encode_bars(spark.createDataFrame(got).drop("reason")), 0)
    records = read_table(spark, folder, "bar_msgs").unionByName(topic.records(spark).withColumn("partition", F.lit(99)))
    table = merge.current_rows(merge.bar_revisions(messages.decode_bar_messages(records)), merge.BAR_KEY)
    assert quality.bar_corrections(ticks.ohlcv_bars(spark, folder), table).collect() == []


def test_errors_of_published_forecasts(spark, folder, closes):
    rows = serving.forecast_table_merge(spark, folder).collect()
    got = {(r.symbol, r.t): r for r in monitoring.published_forecast_errors(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        values = [(i, x) for i, x in enumerate(r.forecast or []) if x is not None and math.isfinite(x)]
        pairs = [(x, closes[at]) for i, x in values if (at := (r.symbol, r.t + i * r.bar_duration_seconds * SECOND)) in closes]
        last = (r.past_30 or [None])[-1]
        found = got[r.symbol, r.t]
        assert (found.n_values, found.n_scored) == (len(values), len(pairs))
        assert found.mae == (pytest.approx(statistics.fmean(abs(x - y) for x, y in pairs)) if pairs else None)
        known = pairs and last is not None and math.isfinite(last)
        assert found.mae_last == (pytest.approx(statistics.fmean(abs(last - y) for _, y in pairs)) if known else None)


def test_backtest(spark, folder, closes):
    drift = {(r.symbol, r.event_ts): r.forecast for r in forecasts.forecast_drift(spark, folder).collect()}
    missed = collections.defaultdict(list)
    for r in ticks.rolling_features(spark, folder).collect():
        for h in range(1, 31):
            close = closes.get((r.symbol, r.last_bar_ts + h * SECOND))
            if close is not None and all(map(math.isfinite, r.past_30)):
                missed[r.symbol, h].append((abs(r.past_30[-1] - close), abs(drift[r.symbol, r.event_ts][h - 1] - close)))
    got = {(r.symbol, r.h): r for r in monitoring.forecast_backtest(spark, folder).collect()}
    assert set(got) == set(missed)
    for key, errors in missed.items():
        last, walk = (statistics.fmean(x) for x in zip(*errors))
        r = got[key]
        assert (r.n, r.mae_last, r.mae_drift) == (len(errors), pytest.approx(last), pytest.approx(walk))
        assert 0 <= r.n_failed <= r.n and (r.mae_auto is None) == (r.n_failed == r.n)


def test_backtest_has_more_tasks_for_more_windows(spark, monkeypatch):
    """What a task sorts grows with its forecast steps, so each gets a bounded number of them."""
    monkeypatch.setattr(forecast, "FIT_ROWS", 1)
    monkeypatch.setattr(quality, "TASK_STEPS", 10)
    folder = run_folder(spark, "eighty-bars")
    # Trades made up for the test, one a second.
    trades = [fixtures.tick_json("X", 10.0 + i % 7, 1.0, fixtures.T0 + 1000 * i, i) for i in range(80)]
    fixtures.messages(spark, trades).write.parquet(f"{folder}/tick_msgs.parquet")
    errors = monitoring.forecast_backtest(spark, folder)        # 51 windows of 30 steps
    plan = errors._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 51), REPARTITION_BY_NUM") == 1 and plan.count(", 153), REPARTITION_BY_NUM") == 2
    assert {r.h: r.n for r in errors.collect()} == {h: 51 - h for h in range(1, 31)}


@pytest.mark.parametrize("block", [7, 1440])
def test_every_minute(spark, monkeypatch, block):
    monkeypatch.setattr(minutes, "BLOCK_MINUTES", block)
    start = dt.datetime(2024, 1, 1)
    traded = {"A": [0, 1, 2, 9, 40], "B": [3, 41, 90], "C": []}
    rows = [(s, start + dt.timedelta(minutes=m), float(m)) for s, at in traded.items() for m in at]
    bars = spark.createDataFrame(rows, "symbol string, event_ts timestamp, close double")
    got = minutes.every_minute(bars, spark.createDataFrame([(s,) for s in traded], "symbol string"), n=4).collect()

    def close(symbol, minute):
        return max((float(m) for m in traded[symbol] if m <= minute), default=None)

    want = []
    for minute in sorted({m for at in traded.values() for m in at}):
        for symbol in traded:
            past = [close(symbol, m) for m in range(minute - 3, minute + 1)]
            want.append((symbol, start + dt.timedelta(minutes=minute), minute in traded[symbol], close(symbol, minute),
                         None if None in past else past))
    assert sorted(map(tuple, got)) == sorted(want, key=lambda r: r[:2])


def test_forecast_for_every_watched_symbol(spark):
    folder = data_dir("odd")
    rows = monitoring.every_symbol_forecast(spark, folder).collect()
    watched = {r.symbol.upper() for r in read_table(spark, folder, "watchlist").collect() if r.symbol}
    times = {r.t for r in rows if r.traded}
    assert {(r.symbol, r.t) for r in rows} == {(s, t) for s in watched for t in times} and len(rows) == len(watched) * len(times)
    for r in rows:
        if r.past_30 is None:
            assert r.sma_30 is r.vol_30 is r.forecast is None
        else:
            assert len(r.past_30) == len(r.forecast) == 30 and r.past_30[-1] == r.close
            assert (r.sma_30, r.vol_30) == (pytest.approx(statistics.fmean(r.past_30)), pytest.approx(statistics.stdev(r.past_30)))
            if len(set(r.past_30)) == 1:
                assert r.vol_30 == 0 and r.forecast == r.past_30
