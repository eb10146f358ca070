"""Input that only looks right, large amounts and empty captures; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.text import two_decimals
from barforge.operators import messages as msg_ops
from barforge.operators import ticks, trades
from barforge.plans import frames, serving, streams
from tests.fixtures import T0, messages, tick_json

GOOD = tick_json("AUSDQ", 1.5, 2.0, T0, 7)
NOT_JSON = [GOOD.replace('"', "'"), GOOD.replace('"AUSDQ"', "'AUSDQ'"), GOOD + " tail", GOOD + GOOD, GOOD + "," + GOOD, f"[{GOOD}]",
            GOOD.encode().replace(b"AUSDQ", b"A\xff"), GOOD[:-3]]


def test_only_whole_json_objects_are_ticks(spark):
    msgs = messages(spark, [GOOD, " \n" + GOOD[:-1] + ', "note": "it\'s"}\n ', *NOT_JSON, GOOD.replace('"AUSDQ"', "12")])
    assert sorted(r.offset for r in ticks.valid_ticks(msgs).collect()) == [0, 1]
    reasons = {r.offset: r.reason for r in ticks.tick_rejects(msgs).collect()}
    last = 2 + len(NOT_JSON)
    assert reasons == {k: "not_json" for k in range(2, last)} | {last: "missing_symbol"}
    assert {r.offset for r in msg_ops.decode_bar_messages(msgs).collect()} == {0, 1, last}


def test_prices_are_decimal_text(spark):
    prices = {'"1.5"': 1.5, "2.25": 2.25, '"1e3"': 1000.0, '"-.5"': -0.5, '"1.5d"': None, '"1.5f"': None,
              '"0x1p3"': None, '"1,000.5"': None, '""': None, "null": None}
    rows = [(k, '{"s":"A","p":%s,"q":"1","E":1,"T":1,"t":1,"m":true}' % p) for k, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "frame_id long, payload string").withColumn("recv_ts", F.timestamp_seconds(F.lit(1)))
    found = {r.frame_id: r.price for r in trades.normalize_trades(df).collect()}
    assert found == dict(enumerate(prices.values()))


def test_large_amounts_have_text(spark):
    values = [1e15, -1e15 - 0.125, 2e15 + 0.25, 123456789012345678.0, 1e300, float("inf"), float("nan"), None]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v double")
    found = [r.text for r in df.select("k", two_decimals(F.col("v")).alias("text")).orderBy("k").collect()]
    assert found == ["%.2f" % v for v in values[:4]] + ["1" + "0" * 300 + ".00", None, None, None]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("tick_msgs", "bar_msgs", "forecast_msgs"):
        spark.createDataFrame([], schemas.ENVELOPE).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], streams.FRAME_SCHEMA).write.parquet(f"{folder}/exchange_msgs.parquet")
    spark.createDataFrame([(1, "AUSDQ", None)], "list_pos int, symbol string, added_ts timestamp").write.parquet(
        f"{folder}/watchlist.parquet")
    return folder


@pytest.mark.parametrize("job", [frames.backfill_bars_from_frames, serving.bar_table_merge,
                                 serving.forecast_table_merge, streams.stream_bars])
def test_empty_captures_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
