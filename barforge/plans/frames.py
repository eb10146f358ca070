"""Jobs over captured exchange trade frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import prepare_session, run_folder
from barforge.operators import bars as bar_ops
from barforge.operators import trades as trade_ops
from barforge.sources.topics import read_table


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "exchange_msgs", spread_on=["frame_id"])


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade frames renamed and typed into tick fields."""
    return trade_ops.normalize_trades(_frames(spark, tables_dir))


def ingest_trade_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade frames published as tick messages keyed by lower-case symbol.

    The messages are written to a raw-ticks folder (one Parquet dataset of
    ``frame_id, key, value``) under the checkpoint root and read back.
    """
    msgs = trade_ops.trade_messages(_frames(spark, tables_dir))
    path = run_folder(spark, "raw-ticks")
    msgs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backfill_bars_from_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second OHLCV bars rebuilt straight from archived trade frames.

    Bars are written to a table partitioned by day and read back.
    """
    ticks = trade_ops.frame_ticks(trade_ops.normalize_trades(_frames(spark, tables_dir)))
    bars = bar_ops.ohlcv_bars(ticks, 1, deduplicate=False,
                              n_ticks=read_table(spark, tables_dir, "exchange_msgs").count())
    path = run_folder(spark, "bar-backfill")
    dated = bars.withColumn("day", F.to_date("event_ts"))
    dated.write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*bars.columns)
