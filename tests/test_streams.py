"""Streams equal their batch counterparts; restarts and late ticks behave."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barforge.config import run_folder
from barforge.operators import merge
from barforge.operators import messages as msg_ops
from barforge.operators import trades as trade_ops
from barforge.plans import frames, serving, streams, ticks
from barforge.sources.folders import complete_folders
from barforge.sources.live import Topic
from barforge.sources.replay import Replay, stage_replay
from barforge.sources.topics import read_table
from barforge.streaming import hub
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import T0, messages, ramp_values, tick_json

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_bars_equal_final_batch_bars(spark, dataset):
    folder = data_dir(dataset)
    got = streams.stream_bars(spark, folder)
    valid = ticks.valid_ticks(spark, folder).where("event_ts is not null")
    limit = valid.agg(F.max("event_ts")).first()[0]
    import datetime as dt
    want = ticks.ohlcv_bars(spark, folder).where(F.col("event_ts") <= F.lit(limit - dt.timedelta(seconds=5)))
    assert_same_rows(got, want.collect(), columns=want.columns)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_update_bars_equal_batch_bars(spark, dataset):
    folder = data_dir(dataset)
    got = streams.stream_bars_update(spark, folder)
    want = ticks.ohlcv_bars(spark, folder)
    assert_same_rows(got, want.collect(), columns=want.columns)


def test_stream_features_are_batch_features(spark, folder):
    got = streams.stream_features(spark, folder)
    want = ticks.rolling_features(spark, folder)
    got_rows = {(r.symbol, r.event_ts): r for r in got.collect()}
    want_rows = {(r.symbol, r.event_ts): r for r in want.collect()}
    assert got_rows and set(got_rows) <= set(want_rows)
    for k, r in got_rows.items():
        assert r.past_30 == want_rows[k].past_30
    import datetime as dt
    limit = ticks.valid_ticks(spark, folder).agg(F.max("event_ts")).first()[0] - dt.timedelta(seconds=6)
    assert {k for k in want_rows if k[1] <= limit} <= set(got_rows)


def test_features_across_micro_batches(spark):
    path, out = run_folder(spark, "feature-ticks"), run_folder(spark, "feature-batches")
    rows = []

    def collect(features, batch):
        rows.extend((batch, r) for r in features.collect())

    values = ramp_values(100, skip=(20, 63))
    for at in range(0, len(values), 13):
        messages(spark, values[at:at + 13], start_offset=at).coalesce(1).write.mode("append").parquet(path)
    bars = streams.sbars.bars_from_windows(streams.sbars.bar_windows(
        streams.sbars.stream_ticks(streams._source(spark, Replay(path, 8, 1)))))
    writer = bars.writeStream.outputMode("append").foreachBatch(streams.sbars.feature_batches(f"{out}/recent", collect))
    streams.run_to_end(writer, f"{out}/checkpoint", chained=False)
    # The last tick has second 99, so bars up to second 94 are final; windows over a gap are not full.
    want = [list(range(100_000 + s - 29, 100_000 + s + 1)) for s in range(94) if not {20, 63} & set(range(s - 29, s + 1)) and s >= 29]
    assert sorted(r.past_30 for _, r in rows) == want and len({batch for batch, _ in rows}) == 3
    held = [spark.read.parquet(f"{out}/recent/{name}").count() for name in complete_folders(spark, f"{out}/recent")]
    assert max(held) <= 29


def test_restart_equals_uninterrupted_run(spark, folder):
    restarted = streams.stream_restart(spark, folder)
    src = read_table(spark, folder, "tick_msgs")
    files = max(spark.sparkContext.defaultParallelism, 1)
    replay = stage_replay(src, run_folder(spark, "replay-straight"), order_col="timestamp",
                          slices=2, files_per_slice=files)
    out = run_folder(spark, "straight")
    q = streams.run_bar_stream(spark, replay, out)
    assert [p["numInputRows"] > 0 for p in q.recentProgress][:2] == [True, True]
    straight = spark.read.parquet(f"{out}/rows").drop("batch")
    assert_same_rows(restarted, straight.collect(), columns=straight.columns)


def test_late_ticks_are_left_out_and_counted_one_by_one(spark):
    # The ramp moves event time on to second 39; the next batch brings five ticks for its bar of second 3,
    # late by one micro-batch, and one in time.
    late = [tick_json("BTCUSDT", 7.0, 1.0, T0 + 3_000 + i, 2_000_000 + i) for i in range(5)]
    batches = [ramp_values(), [*late, tick_json("BTCUSDT", 8.0, 1.0, T0 + 50_000, 3_000_000)]]
    path = run_folder(spark, "late-replay")
    offset = 0
    for vals in batches:
        messages(spark, vals, start_offset=offset).coalesce(1).write.mode("append").parquet(path)
        offset += len(vals)
    replay = Replay(path, 2, 1)
    out = run_folder(spark, "late-bars")
    streams.run_bar_stream(spark, replay, out)
    assert sorted(r.offset for r in streams.late_ticks(spark, replay).collect()) == [40, 41, 42, 43, 44]
    bars = spark.read.parquet(f"{out}/rows")
    assert bars.where("low = 7.0").count() == 0 and bars.count() == 40


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_retention_equals_batch(spark, dataset):
    folder = data_dir(dataset)
    got_b = streams.stream_recent_bars(spark, folder)
    want_b = serving.recent_bars(spark, folder)
    assert_same_rows(got_b, want_b.collect(), columns=want_b.columns)
    got_f = streams.stream_recent_forecasts(spark, folder)
    want_f = serving.recent_forecasts(spark, folder)
    assert_same_rows(got_f, want_f.collect(), columns=want_f.columns)


def test_stream_watchlist_equals_batch(spark, folder):
    got = streams.stream_watchlist(spark, folder)
    rows = serving.watchlist_rows(spark, folder).drop("forecast_values", "bar_duration_seconds")
    lines = serving.summary_lines(spark, folder)
    want = rows.join(lines, "symbol")
    assert_same_rows(got, want.collect(), columns=want.columns)


def test_stream_ingest_equals_batch_ingest(spark, folder):
    got = streams.stream_ingest_frames(spark, folder)
    want = frames.ingest_trade_frames(spark, folder)
    def norm(rows):
        return sorted((r.frame_id, r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in rows)

    assert norm(got.collect()) == norm(want.collect())


def test_trade_messages_carry_normalised_fields(spark, folder):
    msgs = {r.frame_id: json.loads(r.value) for r in frames.ingest_trade_frames(spark, folder).collect()}
    norm = frames.normalize_trades(spark, folder).collect()
    assert len(msgs) == len(norm)
    for r in norm:
        v = msgs[r.frame_id]
        for f in ["symbol", "event_time", "trade_time", "trade_id", "is_buyer_maker", "ingest_time"]:
            assert v.get(f) == getattr(r, f)
        for f in ["price", "quantity"]:
            x, y = v.get(f), getattr(r, f)
            assert (x is None and y is None) or (x == "NaN" and y != y) or x == y


def test_encoded_bars_read_back_unchanged(spark, folder):
    bars = ticks.ohlcv_bars(spark, folder)
    msgs = msg_ops.encode_bars(bars)
    env = msgs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                      F.lit("ohlcv-ticks").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    back = msg_ops.decode_bar_messages(env).select(*bars.columns)
    assert_same_rows(back, bars.collect(), columns=bars.columns)


def test_ticks_roundtrip_is_valid_ticks(spark, folder):
    got = ticks.ticks_roundtrip(spark, folder)
    want = ticks.valid_ticks(spark, folder).select(F.lower("symbol").alias("key"), *got.columns[1:])
    assert_same_rows(got, want.collect(), columns=got.columns)


BAR_TABLE = ["symbol", "event_ts", "open", "high", "low", "close", "vol", "revisions"]


def test_upserts_in_any_order_equal_one_batch(spark, folder, monkeypatch):
    monkeypatch.setattr(merge, "FAN_IN", 2)
    decoded = msg_ops.decode_bar_messages(read_table(spark, folder, "bar_msgs"), deduplicate=False).cache()
    want = merge.current_rows(merge.bar_revisions(decoded), merge.BAR_KEY)
    path = run_folder(spark, "bar-table-parts")
    schema = merge.bar_revisions(decoded).schema
    for batch, part in enumerate([3, 1, 1, 0, 2]):      # the second part comes twice, the newest first
        merge.upsert(merge.bar_revisions(decoded.where(f"offset % 4 = {part}")), path, merge.BAR_KEY, batch)
    assert merge.segments(spark, path) == ["0-3", "4-4"]
    table = merge.read_table(spark, path, merge.BAR_KEY, schema)
    assert_same_rows(table, want.select(*BAR_TABLE).collect(), columns=BAR_TABLE)


def test_half_written_upsert_is_completed(spark, folder):
    decoded = msg_ops.decode_bar_messages(read_table(spark, folder, "bar_msgs"), deduplicate=False).cache()
    merged = merge.bar_revisions(decoded)
    path = run_folder(spark, "bar-table-torn")
    # Made up for the test: a batch whose write ended before it was complete.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        merged.limit(5).write.parquet(f"{path}/0-0")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert merge.read_table(spark, path, merge.BAR_KEY, merged.schema).count() == 0
    merge.upsert(merged, path, merge.BAR_KEY, 0)
    merge.upsert(merged.limit(5), path, merge.BAR_KEY, 0)      # a finished batch replayed changes nothing
    table = merge.read_table(spark, path, merge.BAR_KEY, merged.schema)
    assert_same_rows(table, merge.current_rows(merged, merge.BAR_KEY).select(*BAR_TABLE).collect(), columns=BAR_TABLE)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_streamed_bar_table_equals_batch_merge(spark, dataset):
    want = serving.bar_table_merge(spark, data_dir(dataset))
    assert_same_rows(streams.stream_table_merge(spark, data_dir(dataset)), want.select(*BAR_TABLE).collect(),
                     columns=BAR_TABLE)


def test_trade_frames_parse_case_distinct_keys(spark):
    # A made-up frame: "t" (trade id) and "T" (trade time) differ only by case.
    frame = ('{"e":"trade","E":1704067200123,"s":"BTCUSDT","t":1000000,"p":"100000.50",'
             '"q":0.002,"T":1704067200120,"m":true,"M":true}')
    df = spark.createDataFrame([(1, 0, "btcusdt@trade", None, frame), (2, 0, "x@trade", None, "{bad")],
                               "frame_id bigint, conn_id int, stream string, recv_ts timestamp, payload string")
    (row,) = trade_ops.normalize_trades(df).collect()
    assert (row.trade_id, row.trade_time, row.price, row.quantity) == (1000000, 1704067200120, 100000.5, 0.002)


def test_tick_hub_resumes_both_outputs(spark, folder):
    replay = streams._replay(spark, folder, "tick_msgs", slices=3)
    stopped, straight = run_folder(spark, "hub-stopped"), run_folder(spark, "hub-straight")
    streams.run_tick_hub(spark, replay, stopped, stop_early=True)
    first = streams.hub_output(spark, stopped).groupBy("output").count().collect()
    streams.run_tick_hub(spark, replay, stopped)
    streams.run_tick_hub(spark, replay, straight)
    got, want = streams.hub_output(spark, stopped), streams.hub_output(spark, straight)
    assert 0 < sum(r["count"] for r in first) < want.count()        # it was stopped with ticks left
    assert_same_rows(got, want.collect())
    assert {r.output for r in got.select("output").distinct().collect()} == {"bar", "forecast"}


def test_hub_stops_one_output_when_the_other_ends(spark):
    path, out = run_folder(spark, "hub-ticks"), run_folder(spark, "hub-pair")
    messages(spark, ramp_values()).coalesce(1).write.mode("append").parquet(path)
    queries = hub.start_tick_hub(spark, Topic("raw-ticks", path), *streams.hub_topics(out), f"{out}/checkpoints",
                                 {"processingTime": "1 second"})
    hub.after_first_batch(queries)
    assert all(q.isActive for q in queries)
    queries[1].stop()
    hub.wait_together(queries)
    assert not any(q.isActive for q in queries)
    assert hub.published_bars(streams.hub_topics(out)[0].records(spark)).count() == 40


def test_hub_reports_a_failed_output(spark):
    path, out = run_folder(spark, "hub-ticks"), run_folder(spark, "hub-failure")
    messages(spark, ramp_values()).coalesce(1).write.mode("append").parquet(path)
    open(f"{out}/blocked", "w").close()     # a file stands where the topic's folder should be
    bars, _ = streams.hub_topics(out)
    queries = hub.start_tick_hub(spark, Topic("raw-ticks", path), bars, Topic("feature-ticks", f"{out}/blocked"),
                                 f"{out}/checkpoints", {"processingTime": "1 second"})
    with pytest.raises(StreamingQueryException):
        hub.wait_together(queries)
    assert not any(q.isActive for q in queries)


def test_streams_without_rows_keep_their_columns(spark, folder, tmp_path):
    for name in ("tick_msgs", "bar_msgs", "forecast_msgs"):
        read_table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    read_table(spark, folder, "watchlist").write.parquet(f"{tmp_path}/watchlist.parquet")
    for job in (streams.stream_recent_bars, streams.stream_recent_forecasts, streams.stream_features,
                streams.stream_late_ticks):
        assert job(spark, str(tmp_path)).collect() == []
    waiting = streams.stream_watchlist(spark, str(tmp_path)).collect()
    assert waiting and all(r.n_bars == 0 and not r.has_forecast for r in waiting)


def test_watchlist_refreshes_by_the_clock(spark, folder):
    out = run_folder(spark, "clock")
    query = streams.watchlist_refresher(spark, read_table(spark, folder, "watchlist"), f"{out}/bars",
                                        f"{out}/forecasts", f"{out}/rows", trigger_seconds=1)
    try:
        deadline = time.monotonic() + 60
        while query.isActive and len(query.recentProgress) < 3 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert spark.read.parquet(f"{out}/rows").select("batch").distinct().count() >= 2
