"""Operators with a batch and a stream plan give the same rows on both."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barforge import schemas
from barforge.config import run_folder
from barforge.operators import features
from barforge.operators import messages as msg_ops
from barforge.operators import serving as srv
from barforge.plans import serving, ticks
from barforge.sources.topics import topic_stream_writer
from barforge.streaming.runner import batch_writer, latest_writer, run_to_end, to_console
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_rolling_features_on_a_bar_stream(spark, folder):
    bars = ticks.ohlcv_bars(spark, folder)
    path = run_folder(spark, "bar-rows") + "/rows"
    bars.write.parquet(path)
    stream = spark.readStream.schema(schemas.BAR).parquet(path)
    out = run_folder(spark, "bar-stream-features")
    feats = features.rolling_features(stream, 30, 1)
    run_to_end(feats.writeStream.outputMode("append").foreachBatch(batch_writer(out)), f"{out}/_checkpoint")
    got = spark.read.parquet(out).drop("batch")
    limit = bars.agg(F.max("event_ts")).first()[0]
    want = features.rolling_features(bars, 30, 1).where(F.col("event_ts") <= F.lit(limit) - F.expr("INTERVAL 5 SECONDS"))
    assert got.count() > 0
    assert_same_rows(got, want.collect(), columns=want.columns)


def test_recent_bars_on_a_view_stream(spark, folder):
    view = serving.bar_view(spark, folder)
    path = run_folder(spark, "view-rows") + "/rows"
    view.write.parquet(path)
    stream = spark.readStream.schema(view.schema).parquet(path)
    out = run_folder(spark, "view-stream-retained")
    retained = srv.recent_bars(stream)
    run_to_end(retained.writeStream.outputMode("update").foreachBatch(latest_writer(out, "symbol")),
               f"{out}/_checkpoint")
    got = spark.read.parquet(out).drop("batch")
    want = srv.recent_bars(view)
    assert_same_rows(got, want.collect(), columns=want.columns)


def test_topic_stream_writer_and_console(spark, folder):
    bars = ticks.ohlcv_bars(spark, folder)
    path = run_folder(spark, "bars-for-topic") + "/rows"
    bars.write.parquet(path)
    stream = spark.readStream.schema(schemas.BAR).parquet(path)
    out = run_folder(spark, "bar-topic")
    q = topic_stream_writer(msg_ops.encode_bars(stream), f"{out}/_checkpoint", path=f"{out}/data")
    q = q.trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(f"{out}/data").count() == bars.count()
    c = to_console(stream.select("symbol"), num_rows=1)
    c.processAllAvailable()
    c.stop()


def test_partition_pre_reduction_keeps_every_retained_row(spark):
    import datetime as dt

    from barforge.streaming.state import _partition_top
    t0 = dt.datetime(2025, 6, 2)
    rows = []
    for i in range(400):  # one hot symbol, revisions scattered over partitions
        for rev in range(3 if i % 7 == 0 else 1):
            rows.append(("HOT", t0 + dt.timedelta(seconds=i), float(i * 10 + rev),
                         t0 + dt.timedelta(seconds=i + rev * 1000), rev, 10 * i + rev))
    rows += [("COLD", t0 + dt.timedelta(seconds=i), 1.0, t0, 0, 99999 + i) for i in range(5)]
    view = spark.createDataFrame(rows, "symbol string, t timestamp, close double, timestamp timestamp, "
                                       "partition int, offset bigint")
    view = view.select("partition", "offset", "timestamp", "symbol", "t",
                       F.col("close").alias("open"), F.col("close").alias("high"),
                       F.col("close").alias("low"), "close").repartition(6)
    staged = view.select("symbol", "t", "timestamp", "partition", "offset", "open", "high", "low", "close")
    reduced = staged.mapInPandas(_partition_top(100), staged.schema)
    assert reduced.count() <= 6 * 100 + 5
    want = srv.recent_bars(view).collect()
    got = srv.recent_bars(reduced).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
