"""Streaming queries that run together as one service.

Sources, sinks, checkpoints and the trigger come from the caller, so the same
service follows a broker until it is stopped or works through a stored topic.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barforge.operators import messages as msg_ops
from barforge.operators.forecast import arima_fit, spread_for_fitting
from barforge.operators.trades import trade_messages
from barforge.sources.live import Topic
from barforge.streaming import bars as sbars
from barforge.streaming.runner import start

POLL_SECONDS = 0.2

TO_END = {"availableNow": True}     # a trigger that ends once everything there is has been read


def wait_together(queries: list[StreamingQuery], to_end: bool = False) -> None:
    """Wait until one of the queries ends, then stop the others; raise the error if one failed.

    With ``to_end``, for queries that end by themselves when they have read
    everything, only a failure ends the others early.
    """
    running = any if to_end else all
    try:
        while running(q.isActive for q in queries) and not any(q.exception() for q in queries):
            time.sleep(POLL_SECONDS)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception():
            raise q.exception()


def start_all(spark: SparkSession, checkpoints: str, trigger: dict, writers: dict[str, DataStreamWriter],
              ) -> list[StreamingQuery]:
    """Start named writers with a checkpoint each; none stays running if one can't start."""
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{checkpoints}/{name}").trigger(**trigger)
            queries.append(start(writer, spark, chained=False))
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def after_first_batch(queries: list[StreamingQuery]) -> None:
    """Wait until every query has finished a micro-batch, or one has ended."""
    while all(q.isActive for q in queries) and not all(q.lastProgress for q in queries):
        time.sleep(POLL_SECONDS)


def may_have_dropped(query: StreamingQuery) -> bool:
    """Whether an ended query dropped rows as late, or ran for so long that its first reports are gone."""
    reports = query.recentProgress
    return (not reports or reports[0].batchId > 0
            or any(state.numRowsDroppedByWatermark for report in reports for state in report.stateOperators))


def publisher(topic: Topic, encode=None):
    """foreachBatch function that publishes each micro-batch to a topic."""
    return lambda rows, batch: topic.publish(encode(rows) if encode else rows, batch)


def start_ingest(spark: SparkSession, frames: DataFrame, ticks: Topic, checkpoints: str,
                 trigger: dict) -> list[StreamingQuery]:
    """Publish a stream of raw exchange frames as tick messages."""
    return start_all(spark, checkpoints, trigger,
                     {"ticks": trade_messages(frames).writeStream.foreachBatch(publisher(ticks))})


def forecast_rows(features: DataFrame) -> DataFrame:
    """Full windows with the forecast of a model chosen for each."""
    fitted = spread_for_fitting(features, ["symbol", "event_ts"]).withColumn("_fit", arima_fit(F.col("past_30")))
    return fitted.select("symbol", "event_ts", "last_bar_ts", "past_30", "sma_30", "vol_30",
                         F.lit(1).cast("long").alias("bar_duration_seconds"), F.col("_fit.forecast").alias("forecast"))


def start_tick_hub(spark: SparkSession, ticks: Topic, bars: Topic, forecasts: Topic, checkpoints: str,
                   trigger: dict) -> list[StreamingQuery]:
    """Publish one-second bars (each change) and forecasts (each window once) from a tick topic.

    The two queries have a checkpoint each in ``checkpoints`` and go on from
    there when started again.  Pass them to :func:`wait_together`.
    """
    def made() -> DataFrame:
        return sbars.bars_from_windows(sbars.bar_windows(sbars.stream_ticks(ticks.stream(spark))))

    forecast = publisher(forecasts, lambda features: msg_ops.encode_forecasts(forecast_rows(features)))
    return start_all(spark, checkpoints, trigger, {
        "bars": made().writeStream.outputMode("update").foreachBatch(publisher(bars, msg_ops.encode_bars)),
        "forecasts": made().writeStream.outputMode("append").foreachBatch(
            sbars.feature_batches(f"{checkpoints}/recent-bars", forecast))})


def published_bars(bars: DataFrame) -> DataFrame:
    """The last published value of every bar, from the records of a bar topic."""
    decoded = msg_ops.decode_bar_messages(bars, deduplicate=False)
    values = F.struct("open", "high", "low", "close", "vol")
    newest = F.max_by(values, F.struct("timestamp", "partition", "offset")).alias("_v")
    return decoded.groupBy("symbol", "event_ts").agg(newest).select("symbol", "event_ts", "_v.*")


def published_forecasts(forecasts: DataFrame) -> DataFrame:
    """Rows as :func:`forecast_rows` made them, from the records of a forecast topic."""
    rows = msg_ops.decode_forecast_messages(forecasts, deduplicate=False)
    return rows.select("symbol", "event_ts",
                       (F.col("event_ts") - F.make_dt_interval(secs=F.col("bar_duration_seconds"))).alias("last_bar_ts"),
                       "past_30", "sma_30", "vol_30", "bar_duration_seconds",
                       F.transform("forecast", lambda v: F.coalesce(v, F.lit(float("nan")))).alias("forecast"))
