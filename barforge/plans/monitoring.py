"""Jobs that judge the live service by the stored ticks and mend what it missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import BAR_TOPIC, HORIZON, MIN_HISTORY, run_folder
from barforge.operators import bars as bar_ops
from barforge.operators import forecast as fc
from barforge.operators import messages, minutes, quality
from barforge.operators import ticks as tick_ops
from barforge.operators.symbols import watch_symbols
from barforge.plans import serving, ticks
from barforge.sources.live import Topic
from barforge.sources.topics import read_table


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that the bar topic lacks or holds with other values than all stored ticks give.

    Each is also published as a bar message, to be merged like any revision.
    """
    out = run_folder(spark, "bar-corrections")
    found = quality.bar_corrections(ticks.ohlcv_bars(spark, tables_dir), serving.bar_table_merge(spark, tables_dir))
    found.write.mode("overwrite").parquet(f"{out}/rows")
    found = spark.read.parquet(f"{out}/rows")
    Topic(BAR_TOPIC, f"{out}/{BAR_TOPIC}").publish(messages.encode_bars(found.drop("reason")), 0)
    return found


def published_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each published forecast missed the closes that were then traded."""
    return quality.published_errors(serving.forecast_table_merge(spark, tables_dir), ticks.ohlcv_bars(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the automatic forecast at each step, beside drift and a repeated last close."""
    out = run_folder(spark, "backtest")
    ticks.ohlcv_bars(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/bars")     # read by windows and scores
    bars = spark.read.parquet(f"{out}/bars")
    windows = ticks.feature_ops.rolling_features(bars).where(F.forall("past_30", quality.finite))
    windows.select("symbol", "last_bar_ts", "past_30").write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    n = windows.count()         # decides how many tasks fit and score
    fitted = fc.spread_for_fitting(windows, ["symbol", "last_bar_ts"], n_rows=n)
    forecasts = fitted.select(
        "symbol", "last_bar_ts", F.array_repeat(F.element_at("past_30", -1), HORIZON).alias("last"),
        fc.drift(F.col("past_30"), HORIZON).alias("drift"),
        fc.arima_fit(F.col("past_30"), HORIZON, MIN_HISTORY)["forecast"].alias("auto"))
    errors = quality.step_errors(forecasts, bars, ["last", "drift", "auto"], n_steps=n * HORIZON)
    return errors.select("symbol", "h", "n", "mae_last", "mae_drift", "mae_auto", F.col("failed_auto").alias("n_failed"))


def every_symbol_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and a forecast for every watched symbol and minute, its last close carried over silent minutes."""
    watchlist = read_table(spark, tables_dir, "watchlist")
    watched = tick_ops.select_symbols(
        tick_ops.valid_ticks(ticks.tick_messages(spark, tables_dir), deduplicate=False), watchlist)
    out = run_folder(spark, "minute-bars")
    bar_ops.ohlcv_bars(watched.withColumn("symbol", F.upper("symbol")), 60,
                       n_ticks=read_table(spark, tables_dir, "tick_msgs").count()).write.mode("overwrite").parquet(out)
    rows = minutes.every_minute(spark.read.parquet(out), watch_symbols(watchlist)).withColumnRenamed("past", "past_30")
    same = F.array_min("past_30") == F.array_max("past_30")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = F.when(same, F.get("past_30", 0)).otherwise(total(F.col("past_30")) / F.size("past_30"))
    squares = total(F.transform("past_30", lambda x: (x - F.col("sma_30")) * (x - F.col("sma_30"))))
    rows = rows.withColumn("sma_30", mean).withColumn("vol_30", F.sqrt(squares / (F.size("past_30") - 1)))
    fit = fc.arima_fit(F.col("past_30"), HORIZON, MIN_HISTORY)["forecast"]
    return fc.spread_for_fitting(rows, ["symbol", "t"]).withColumn("forecast", fit).select(
        "symbol", "t", "traded", "close", "past_30", "sma_30", "vol_30",
        F.when(F.col("past_30").isNotNull(), F.col("forecast")).alias("forecast"))
