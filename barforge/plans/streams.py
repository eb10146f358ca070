"""Streaming jobs over captured topics replayed as streams.

Each job stages its capture as a replay folder under the checkpoint root,
runs the streaming query to completion (available-now trigger, checkpointed)
and returns what the query published, read back in batch.  Against a live
broker the same operators run on ``read_topic_stream(kafka=...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge import schemas
from barforge.config import BAR_TOPIC, FORECAST_TOPIC, TICK_TOPIC, WATERMARK_SECONDS, prepare_session, run_folder
from barforge.functions.timecols import bar_end
from barforge.operators import merge
from barforge.operators import messages as msg_ops
from barforge.operators import routing
from barforge.operators import serving as srv
from barforge.operators import trades as trade_ops
from barforge.operators.symbols import watch_symbols
from barforge.sources.live import Topic
from barforge.sources.replay import Replay, stage_replay, stage_slices
from barforge.sources.topics import read_table, read_topic_stream
from barforge.streaming import bars as sbars
from barforge.streaming import hub
from barforge.streaming import state as sstate
from barforge.streaming.runner import batch_writer, latest_writer, read_batches, run_to_end, start

FEATURES = ("symbol string, event_ts timestamp, last_bar_ts timestamp, past_30 array<double>, "
            "sma_30 double, vol_30 double")
LATE_REPORT = "batch_id int, watermark timestamp, late_ticks long"
FRAME_SCHEMA = "frame_id bigint, conn_id int, stream string, recv_ts timestamp, payload string"


def _replay(spark: SparkSession, tables_dir: str, table: str, slices: int = 1,
            order_col: str = "timestamp") -> Replay:
    prepare_session(spark)
    src = read_table(spark, tables_dir, table)
    return stage_replay(src, run_folder(spark, f"replay-{table}"), order_col=order_col,
                        slices=slices, files_per_slice=max(spark.sparkContext.defaultParallelism, 1))


def _source(spark: SparkSession, replay: Replay) -> DataFrame:
    return read_topic_stream(spark, replay.path, max_files_per_trigger=replay.files_per_slice)


def stream_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick-topic record delivered once with its envelope, from the earliest offset."""
    replay = _replay(spark, tables_dir, "tick_msgs")
    out = run_folder(spark, "tick-records")
    stream = _source(spark, replay).select("key", "value", "topic", "partition", "offset", "timestamp")
    run_to_end(stream.writeStream.format("parquet").option("path", out), f"{out}/_checkpoint", spark=spark)
    return spark.read.schema(stream.schema).parquet(out)


def _publish_bars(path: str):
    """foreachBatch: bar rows to ``path/rows``, keyed bar messages to ``path/topic``."""
    rows = batch_writer(f"{path}/rows")
    topic = batch_writer(f"{path}/topic", msg_ops.encode_bars)

    def write(df, batch_id):
        df = df.persist()
        rows(df, batch_id)
        topic(df, batch_id)
        df.unpersist()
    return write


def run_bar_stream(spark: SparkSession, replay: Replay, out: str, mode: str = "append",
                   checkpoint: str | None = None, delay_seconds: int = WATERMARK_SECONDS):
    """Bars of a tick replay published per micro-batch; returns the finished query."""
    ticks = sbars.stream_ticks(_source(spark, replay))
    bars = sbars.bars_from_windows(sbars.bar_windows(ticks, 1, delay_seconds))
    writer = bars.writeStream.outputMode(mode).foreachBatch(_publish_bars(out))
    return run_to_end(writer, checkpoint or f"{out}/_checkpoint", chained=False, spark=spark)


def stream_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second bars on the tick stream, 5-second watermark, each emitted once when final."""
    replay = _replay(spark, tables_dir, "tick_msgs")
    out = run_folder(spark, "stream-bars")
    run_bar_stream(spark, replay, out, "append")
    return read_batches(spark, f"{out}/rows", schemas.BAR).drop("batch")


def stream_bars_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-mode bars: every change re-published; returns each bar's last emitted value."""
    replay = _replay(spark, tables_dir, "tick_msgs")
    out = run_folder(spark, "stream-bars-update")
    run_bar_stream(spark, replay, out, "update")
    emitted = read_batches(spark, f"{out}/rows", schemas.BAR)
    last = F.max_by(F.struct("open", "high", "low", "close", "vol"), "batch").alias("_v")
    return (emitted.groupBy("symbol", "event_ts").agg(last)
            .select("symbol", "event_ts", "_v.open", "_v.high", "_v.low", "_v.close", "_v.vol"))


def late_ticks(spark: SparkSession, replay: Replay, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Ticks that the bar stream leaves out, because the watermark had reached the end of their bar.

    A query that only notes each tick's micro-batch reads the same replay with
    the same limits, so its batches are those of the bar stream.  The
    ``watermark`` of a batch is the largest event time of all earlier ones
    minus the delay.
    """
    path = run_folder(spark, "tick-batches")
    ticks = sbars.stream_ticks(_source(spark, replay)).select(
        "partition", "offset", "symbol", "event_ts", bar_end(F.col("event_ts"), 1).alias("bar_end"))
    run_to_end(ticks.writeStream.foreachBatch(batch_writer(path)), f"{path}/_checkpoint", spark=spark)
    tagged = read_batches(spark, path, ticks.schema).withColumnRenamed("batch", "batch_id")
    # One row a micro-batch.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = tagged.groupBy("batch_id").agg(F.max("event_ts").alias("_last")).select(
        "batch_id", (F.max("_last").over(earlier) - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark"))
    return (tagged.join(marks, "batch_id").where(F.col("bar_end") <= F.col("watermark"))
            .select("partition", "offset", "symbol", "event_ts", "bar_end", "batch_id", "watermark"))


def stream_late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks the bar stream drops as late, with the day replayed in 24 hourly micro-batches."""
    return late_ticks(spark, _replay(spark, tables_dir, "tick_msgs", slices=24))


def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bar features on the bar stream, each full window emitted once when closed."""
    replay = _replay(spark, tables_dir, "tick_msgs")
    out = run_folder(spark, "stream-features")
    bars = sbars.bars_from_windows(sbars.bar_windows(sbars.stream_ticks(_source(spark, replay))))
    features = sbars.feature_batches(f"{out}/recent-bars", batch_writer(f"{out}/rows"))
    run_to_end(bars.writeStream.outputMode("append").foreachBatch(features), f"{out}/_checkpoint",
               chained=False, spark=spark)
    return read_batches(spark, f"{out}/rows", FEATURES).drop("batch")


def stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar stream stopped after its first micro-batch and resumed from its checkpoint."""
    prepare_session(spark)
    src = read_table(spark, tables_dir, "tick_msgs")
    path = run_folder(spark, "replay-restart")
    files = max(spark.sparkContext.defaultParallelism, 1)
    out = run_folder(spark, "stream-restart")
    for _ in stage_slices(src, path, order_col="timestamp", slices=2, files_per_slice=files):
        run_bar_stream(spark, Replay(path, 2, files), out)
    return read_batches(spark, f"{out}/rows", schemas.BAR).drop("batch")


def stream_ingest_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange frames normalised as a stream and published once each, across a restart."""
    prepare_session(spark)
    src = read_table(spark, tables_dir, "exchange_msgs")
    path = run_folder(spark, "replay-frames")
    files = max(spark.sparkContext.defaultParallelism, 1)
    out = run_folder(spark, "raw-ticks-stream")
    for i in stage_slices(src, path, order_col="frame_id", slices=2, files_per_slice=files):
        frames = spark.readStream.schema(FRAME_SCHEMA).option("maxFilesPerTrigger", files).parquet(path)
        msgs = trade_ops.trade_messages(frames)
        writer = msgs.writeStream.format("parquet").option("path", out)
        run_to_end(writer, f"{out}/_checkpoint", spark=spark)
    return spark.read.schema("frame_id bigint, key string, value string").parquet(out)


def hub_topics(out: str) -> tuple[Topic, Topic]:
    """Folder topics in ``out`` for the bars and the forecasts of a tick hub."""
    return Topic(BAR_TOPIC, f"{out}/{BAR_TOPIC}"), Topic(FORECAST_TOPIC, f"{out}/{FORECAST_TOPIC}")


def run_tick_hub(spark: SparkSession, replay: Replay, out: str, stop_early: bool = False) -> list[StreamingQuery]:
    """Publish bars and forecasts of a tick replay to topics in ``out``, going on from their checkpoints there.

    ``stop_early`` stops both outputs after their first micro-batch.  Returns their queries, which have ended.
    """
    ticks = Topic(TICK_TOPIC, replay.path, files_per_batch=replay.files_per_slice)
    # The first micro-batch starts at once, the next one would an hour later.
    trigger = {"processingTime": "1 hour"} if stop_early else hub.TO_END
    queries = hub.start_tick_hub(spark, ticks, *hub_topics(out), f"{out}/checkpoints", trigger)
    if stop_early:
        hub.after_first_batch(queries)
        queries[0].stop()
    hub.wait_together(queries, to_end=not stop_early)
    return queries


def tick_hub_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars and forecasts published from the tick stream; returns the forecast rows.

    The number of ticks that the bars leave out as late, by micro-batch, is
    written beside the outputs as ``late-report``.  The ticks are read again
    for it only if the bars did leave some out.
    """
    replay = _replay(spark, tables_dir, "tick_msgs")
    out = run_folder(spark, "tick-hub")
    bars, _ = run_tick_hub(spark, replay, out)
    late = spark.createDataFrame([], LATE_REPORT)
    if hub.may_have_dropped(bars):
        late = late_ticks(spark, replay).groupBy("batch_id", "watermark").agg(F.count("*").alias("late_ticks"))
    late.write.mode("overwrite").parquet(f"{out}/late-report")
    return hub.published_forecasts(hub_topics(out)[1].records(spark))


def tick_hub_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a tick hub published that was stopped with ticks left and started again.

    Rows with ``output`` "bar" hold each bar's last published value, rows with
    "forecast" the published forecasts.
    """
    replay = _replay(spark, tables_dir, "tick_msgs", slices=3)
    out = run_folder(spark, "tick-hub-restart")
    run_tick_hub(spark, replay, out, stop_early=True)
    run_tick_hub(spark, replay, out)
    return hub_output(spark, out)


def hub_output(spark: SparkSession, out: str) -> DataFrame:
    """Bars and forecasts that a tick hub has published in ``out``, one below the other."""
    bars, forecasts = hub_topics(out)
    rows = hub.published_bars(bars.records(spark)).withColumn("output", F.lit("bar")).unionByName(
        hub.published_forecasts(forecasts.records(spark)).withColumn("output", F.lit("forecast")),
        allowMissingColumns=True)
    return rows.select("output", "symbol", "event_ts", "open", "high", "low", "close", "vol", "last_bar_ts", "past_30",
                       "sma_30", "vol_30", "bar_duration_seconds", "forecast")


def _routed_stream(spark: SparkSession, tables_dir: str, table: str, decode, view) -> DataFrame:
    replay = _replay(spark, tables_dir, table)
    decoded = decode(_source(spark, replay))
    routed = routing.route_known(decoded, read_table(spark, tables_dir, "watchlist"))
    return view(routed)


def _run_retention(spark: SparkSession, tables_dir: str, table: str, decode, view, retain,
                   name: str) -> str:
    out = run_folder(spark, name)
    snaps = retain(_routed_stream(spark, tables_dir, table, decode, view))
    run_to_end(snaps.writeStream.outputMode("update").foreachBatch(latest_writer(f"{out}/latest", "symbol")),
               f"{out}/_checkpoint", spark=spark)
    return out


RETAINED_BARS = "symbol string, t timestamp, open double, high double, low double, close double, rn int"
RETAINED_FORECASTS = (
    "symbol string, last_actual_time timestamp, forecast_values array<double>, bar_duration_seconds long, rn int")


def _latest_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, f"{path}/latest", RETAINED_BARS).drop("batch")


def _latest_forecasts(spark: SparkSession, path: str) -> DataFrame:
    snaps = read_batches(spark, f"{path}/latest", RETAINED_FORECASTS).drop("batch")
    return snaps.withColumn("forecast_values", F.transform(
        "forecast_values", lambda v: F.coalesce(v, F.lit(float("nan")))))


def _decode_bars_stream(msgs: DataFrame) -> DataFrame:
    return msg_ops.decode_bar_messages(msgs, deduplicate=False)


def _decode_forecasts_stream(msgs: DataFrame) -> DataFrame:
    return msg_ops.decode_forecast_messages(msgs, deduplicate=False)


def _retained_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_retention(spark, tables_dir, "bar_msgs", _decode_bars_stream, srv.bar_view,
                         sstate.retain_recent_bars, "retained-bars")
    return _latest_bars(spark, out)


def _retained_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_retention(spark, tables_dir, "forecast_msgs", _decode_forecasts_stream,
                         srv.forecast_view, sstate.retain_recent_forecasts, "retained-forecasts")
    return _latest_forecasts(spark, out)


def stream_recent_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched symbol's newest 100 bars kept up to date as bounded keyed state."""
    return _retained_bars(spark, tables_dir).select("symbol", "t", "open", "high", "low", "close", "rn")


def stream_recent_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched symbol's newest 60 forecasts kept up to date as bounded keyed state."""
    return _retained_forecasts(spark, tables_dir).select(
        "symbol", "last_actual_time", "forecast_values", "bar_duration_seconds", "rn")


def refresh_watchlist(watchlist: DataFrame, bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Watchlist rows and summary lines from the retained bars and forecasts."""
    rows = srv.watchlist_rows(watch_symbols(watchlist), srv.symbol_snapshot(bars, forecasts))
    summary = srv.summary_text("symbol", F.col("n_bars") > 0, "close", srv.next_forecast())
    return rows.select("symbol", "list_pos", "n_bars", "last_t", "close", "forecast_time",
                       "has_forecast", summary.alias("summary"))


def watchlist_refresher(spark: SparkSession, watchlist: DataFrame, bars_path: str,
                        forecasts_path: str, out: str, trigger_seconds: int = 10):
    """A query that recomputes the watchlist rows every ``trigger_seconds`` seconds.

    A clock drives it, so new forecasts show without new bars.  Each refresh
    reads the newest snapshots of both retention outputs and writes the rows
    to ``out/batch=<id>``.  Returns the started query.
    """
    def rows(_: DataFrame) -> DataFrame:
        return refresh_watchlist(watchlist, _latest_bars(spark, bars_path), _latest_forecasts(spark, forecasts_path))

    clock = spark.readStream.format("rate").load()
    writer = clock.writeStream.foreachBatch(batch_writer(out, rows)).option("checkpointLocation", f"{out}/_checkpoint")
    return start(writer.trigger(processingTime=f"{trigger_seconds} seconds"), spark)


def stream_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist rows and summaries recomputed from the retained bar and forecast state.

    The retention streams consume their topics first, then the rows are made
    once; a live dashboard starts :func:`watchlist_refresher` instead.
    """
    bars, forecasts = _retained_bars(spark, tables_dir), _retained_forecasts(spark, tables_dir)
    return refresh_watchlist(read_table(spark, tables_dir, "watchlist"), bars, forecasts)


def run_bar_table(spark: SparkSession, replay: Replay, table: str, checkpoint: str):
    """Keep the keyed bar table current from the bar topic; returns the finished query.

    Each micro-batch is merged and upserted under its batch id, so a restart
    from the checkpoint resumes without applying a batch twice.
    """
    decoded = msg_ops.decode_bar_messages(_source(spark, replay), deduplicate=False)
    return run_to_end(decoded.writeStream.foreachBatch(
        lambda rows, batch: merge.upsert(merge.bar_revisions(rows), table, merge.BAR_KEY, batch)), checkpoint,
        spark=spark)


def bar_table(spark: SparkSession, table: str) -> DataFrame:
    """The bar table that :func:`run_bar_table` keeps."""
    no_records = msg_ops.decode_bar_messages(spark.createDataFrame([], schemas.ENVELOPE), deduplicate=False)
    return merge.read_table(spark, table, merge.BAR_KEY, merge.bar_revisions(no_records).schema)


def stream_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table kept current from the bar topic, after all of it came in as micro-batches."""
    prepare_session(spark)
    files = max(spark.sparkContext.defaultParallelism, 1)
    replay = stage_replay(read_table(spark, tables_dir, "bar_msgs"), run_folder(spark, "replay-bar-table"),
                          order_col="timestamp", slices=4, files_per_slice=files, distinct=False)
    path = run_folder(spark, "bar-table-stream")
    run_bar_table(spark, replay, f"{path}/table", f"{path}/checkpoint")
    return bar_table(spark, f"{path}/table")
