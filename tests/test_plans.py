"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from barforge.config import run_folder
from barforge.operators import bars
from barforge.plans import forecasts, serving, streams, ticks
from barforge.sources.replay import Replay
from barforge.streaming import hub
from tests.conftest import data_dir
from tests.fixtures import T0, messages, tick_json


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_bars_use_hash_aggregates_and_no_python(spark, folder):
    plan = _plan(ticks.ohlcv_bars(spark, folder))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Python" not in plan
    # One exchange on the bar keys plus trade id, one small exchange on the bar keys.
    assert plan.count("hashpartitioning(symbol") == 2
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_batch_windows_are_partitioned_and_not_expanded(spark, folder):
    plan = _plan(ticks.rolling_features(spark, folder))
    assert "Expand" not in plan and "Python" not in plan
    assert "Window [" in plan and "hashpartitioning(symbol" in plan and "_block" in plan


def test_routing_broadcasts_the_watchlist(spark, folder):
    plan = _plan(serving.known_symbols(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_retention_limits_before_the_shuffle(spark, folder):
    plan = _plan(serving.recent_bars(spark, folder))
    assert plan.count("WindowGroupLimit") == 2


def test_only_the_arima_fit_runs_python(spark, folder):
    assert "Python" not in _plan(forecasts.forecast_diff_order(spark, folder))
    assert "Python" not in _plan(forecasts.forecast_ar1(spark, folder))
    auto = _plan(forecasts.forecast_auto(spark, folder))
    assert auto.count("ArrowEvalPython") == 1


def test_update_mode_republishes_a_bar_split_over_micro_batches(spark):
    first = [tick_json("X", 10.0, 1.0, T0 + 100, 1), tick_json("X", 11.0, 1.0, T0 + 200, 2)]
    second = [tick_json("X", 9.0, 2.0, T0 + 300, 3)]
    path = run_folder(spark, "split-bar")
    messages(spark, first).coalesce(1).write.mode("append").parquet(path)
    messages(spark, second, start_offset=2).coalesce(1).write.mode("append").parquet(path)
    out = run_folder(spark, "split-bar-out")
    streams.run_bar_stream(spark, Replay(path, 2, 1), out, "update")
    rows = sorted(spark.read.parquet(f"{out}/rows").collect(), key=lambda r: r.batch)
    assert [(r.close, r.vol) for r in rows] == [(11.0, 2.0), (9.0, 4.0)]
    assert (rows[-1].open, rows[-1].high, rows[-1].low) == (10.0, 11.0, 9.0)


def test_json_is_checked_before_the_generator(spark, folder):
    """Generators that hold a parser are not compiled, so nothing else should run in them."""
    plan = _plan(ticks.valid_ticks(spark, folder))
    assert "lengthOfJsonArray" in plan
    assert not [line for line in plan.splitlines() if "Generate" in line and "lengthOfJsonArray" in line]


def test_bar_messages_have_more_tasks_for_more_ticks(spark, folder, monkeypatch):
    monkeypatch.setattr(bars, "TASK_TICKS", 100)
    assert _plan(ticks.encode_messages(spark, folder)).count(", 180), REPARTITION_BY_NUM") == 2


def test_hub_reads_ticks_again_only_if_some_were_late(spark):
    late = tick_json("X", 9.0, 2.0, T0, 3)
    for last, dropped in ((late, True), (tick_json("X", 9.0, 2.0, T0 + 60_000, 3), False)):
        path = run_folder(spark, "hub-ticks")
        messages(spark, [tick_json("X", 10.0, 1.0, T0 + 60_000, 1)]).coalesce(1).write.mode("append").parquet(path)
        messages(spark, [last], start_offset=1).coalesce(1).write.mode("append").parquet(path)
        replay = Replay(path, 2, 1)
        query, _ = streams.run_tick_hub(spark, replay, run_folder(spark, "hub"))
        assert hub.may_have_dropped(query) == dropped == (streams.late_ticks(spark, replay).count() > 0)
