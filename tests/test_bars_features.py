"""Bars and rolling features on hand-built ticks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from barforge.operators import bars, features, ticks
from tests.fixtures import T0, messages, ramp_values, tick_json, ts


def _bars(spark, values, seconds=1):
    return bars.ohlcv_bars(ticks.valid_ticks(messages(spark, values), deduplicate=False), seconds)


def test_open_close_follow_trade_id_not_arrival(spark):
    vals = [tick_json("X", p, 1.0, T0 + 100 + k, tid) for k, (tid, p) in
            enumerate([(3, 9.0), (1, 10.0), (4, 11.0), (2, 12.0)])]
    (row,) = _bars(spark, vals).collect()
    assert (row.open, row.high, row.low, row.close, row.vol) == (10.0, 12.0, 9.0, 11.0, 4.0)


def test_equal_trade_ids_break_ties_by_price(spark):
    vals = [tick_json("X", 5.0, 1.0, T0 + 1, 7), tick_json("X", 3.0, 1.0, T0 + 2, 7),
            tick_json("X", 8.0, 1.0, T0 + 3, 9), tick_json("X", 6.0, 1.0, T0 + 4, 9)]
    (row,) = _bars(spark, vals).collect()
    assert row.open == 3.0 and row.close == 8.0


def test_interval_boundary(spark):
    vals = [tick_json("X", 1.0, 1.0, T0 + 999, 1), tick_json("X", 2.0, 1.0, T0 + 1000, 2)]
    ends = sorted(r.event_ts for r in _bars(spark, vals).collect())
    assert ends == [ts(T0 + 1000), ts(T0 + 2000)]


def test_copies_count_once_replays_twice(spark):
    v = tick_json("X", 1.0, 2.0, T0, 1)
    m = messages(spark, [v, v])  # offsets 0 and 1: a replayed trade
    copy = m.where("offset = 0")  # a record captured twice
    both = m.unionByName(copy)
    (row,) = bars.ohlcv_bars(ticks.valid_ticks(both, deduplicate=False), 1).collect()
    assert row.vol == 4.0


def test_bad_messages_are_dropped_and_missing_event_time_passes(spark):
    vals = ["not json", None, tick_json("X", "1.5", 1.0, T0, 1),  # quoted price
            tick_json("X", 1.0, 1.0, None, 2, trade_time=T0),     # no event time
            tick_json(None, 1.0, 1.0, T0, 3),                     # no symbol
            tick_json("X", 1.0, 1.0, T0, 4, maker="true")]        # flag as text
    m = messages(spark, vals)
    valid = ticks.valid_ticks(m).collect()
    assert [r.trade_id for r in valid] == [2] and valid[0].event_ts is None
    assert _bars(spark, vals).count() == 0
    reasons = {r.offset: r.reason for r in ticks.tick_rejects(m).collect()}
    assert reasons == {0: "not_json", 1: "null_value", 2: "missing_price", 4: "missing_symbol",
                       5: "missing_is_buyer_maker"}


def test_bar_laws_hold_under_repartitioning(spark):
    rng = np.random.default_rng(7)
    qty = [float(rng.integers(1, 5)) for _ in range(400)]
    vals = [tick_json(str(rng.choice(["A", "b", " c"])), float(rng.normal(100, 5)),
                      qty[i], T0 + int(rng.integers(0, 20000)), int(i))
            for i in range(400)]
    m = messages(spark, vals)
    base = bars.ohlcv_bars(ticks.valid_ticks(m, deduplicate=False), 1)
    shuffled = bars.ohlcv_bars(ticks.valid_ticks(m.repartition(7).orderBy(F.rand(3)),
                                                 deduplicate=False), 1)
    a = sorted(map(tuple, base.collect()))
    b = sorted(map(tuple, shuffled.collect()))
    assert a == b
    for r in a:
        assert r[4] <= r[2] <= r[3] and r[4] <= r[5] <= r[3]
    assert math.isclose(sum(r[6] for r in a), sum(qty))


def test_ramp_features(spark):
    b = _bars(spark, ramp_values())
    assert b.count() == 40
    rows = sorted(features.rolling_features(b, 30, 1).collect(), key=lambda r: r.event_ts)
    assert len(rows) == 11
    for j, r in enumerate(rows):
        assert r.event_ts == ts(T0 + (31 + j) * 1000)
        assert r.last_bar_ts == ts(T0 + (30 + j) * 1000)
        assert r.past_30 == [100000.0 + j + k for k in range(30)]
        assert math.isclose(r.sma_30, 100014.5 + j)
        assert math.isclose(r.vol_30, math.sqrt(77.5), rel_tol=1e-9)


def test_gaps_suppress_windows(spark):
    end_gap = _bars(spark, ramp_values(skip=(35,)))
    assert end_gap.count() == 39
    assert features.rolling_features(end_gap, 30, 1).count() == 6
    mid_gap = _bars(spark, ramp_values(skip=(20,)))
    assert features.rolling_features(mid_gap, 30, 1).count() == 0


def test_time_blocks_give_the_same_windows(spark):
    b = _bars(spark, ramp_values(80, skip=(57,)))
    big = sorted(map(tuple, features.rolling_features(b, 30, 1).collect()))
    small = sorted(map(tuple, features.rolling_features(b, 30, 1, block_bars=31).collect()))
    hist_big = sorted(map(tuple, features.rolling_history(b, 30, 1).collect()))
    hist_small = sorted(map(tuple, features.rolling_history(b, 30, 1, block_bars=30).collect()))
    assert big == small and len(big) > 0
    assert hist_big == hist_small and len(hist_big) == 79


def test_tasks_of_bars_are_not_merged(spark):
    """The hash tables of a bar task need many times the memory of its shuffled rows."""
    rows = spark.range(100).selectExpr(
        "'t' topic", "0 partition", "id offset", "'a' symbol", "1.5d price", "1d quantity", "id trade_id",
        "timestamp_seconds(id) event_ts")
    plan = bars.ohlcv_bars(rows)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_bars_have_more_tasks_for_more_ticks(spark):
    """A task's hash tables grow with its ticks, so each gets a bounded number of them."""
    rows = spark.range(100).selectExpr(
        "'t' topic", "0 partition", "id offset", "'a' symbol", "1.5d price", "1d quantity", "id trade_id",
        "timestamp_seconds(id) event_ts")
    plan = bars.ohlcv_bars(rows, n_ticks=77 * bars.TASK_TICKS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 77), REPARTITION_BY_NUM") == 2
