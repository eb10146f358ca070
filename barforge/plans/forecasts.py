"""Forecast jobs over the rolling windows of one-second bars from the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import HORIZON, MIN_HISTORY
from barforge.operators import forecast as fc
from barforge.plans import ticks

# Order used by the fixed-order job: ARIMA(1, 1, 1) with drift.
FIXED_ORDER = (1, 1, 1)


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.rolling_features(spark, tables_dir)


def forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full 30-bar window forecast 30 steps with the random walk with drift."""
    w = _windows(spark, tables_dir)
    return w.select("symbol", "event_ts", fc.drift(F.col("past_30"), HORIZON).alias("forecast"))


def forecast_ar1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full window forecast with a least-squares AR(1) with intercept."""
    w = _windows(spark, tables_dir)
    a, b = fc.ar1_coefficients(F.col("past_30"))
    w = w.select("symbol", "event_ts", "past_30", a.alias("a"), b.alias("b"))
    return w.select("symbol", "event_ts", "a", "b",
                    fc.ar1_path(F.col("past_30"), F.col("a"), F.col("b"), HORIZON).alias("forecast"))


def forecast_diff_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differencing order of every full window by repeated KPSS tests at 5%."""
    w = _windows(spark, tables_dir).select("symbol", "event_ts", "past_30")
    return fc.with_diff_order(w, "past_30").select("symbol", "event_ts", "d", "kpss_level")


def forecast_guards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's rolling history forecast with per-row failure isolation."""
    h = ticks.rolling_history(spark, tables_dir)
    status, forecast = fc.guarded_drift(F.col("history"), HORIZON, MIN_HISTORY)
    return h.select("symbol", "event_ts", "n", status.alias("status"), forecast.alias("forecast"))


def _fitted(spark: SparkSession, tables_dir: str, order=None) -> DataFrame:
    w = fc.spread_for_fitting(_windows(spark, tables_dir), ["symbol", "event_ts"])
    return w.withColumn("_fit", fc.arima_fit(F.col("past_30"), HORIZON, MIN_HISTORY, order))


def forecast_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full window forecast with an automatically selected ARIMA model."""
    return _fitted(spark, tables_dir).select(
        "symbol", "event_ts", "past_30", F.col("_fit.forecast").alias("forecast"),
        F.col("_fit.d").alias("d"))


def forecast_model_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ARIMA order the stepwise search picks for every full window, with fit status."""
    return _fitted(spark, tables_dir).select(
        "symbol", "event_ts", F.col("_fit.p").alias("p"), F.col("_fit.d").alias("d"),
        F.col("_fit.q").alias("q"), F.col("_fit.constant").alias("constant"),
        F.col("_fit.aic").alias("aic"), F.col("_fit.status").alias("status"))


def forecast_fixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full window forecast with the given order, skipping the search."""
    return _fitted(spark, tables_dir, FIXED_ORDER).select(
        "symbol", "event_ts", "past_30", F.col("_fit.forecast").alias("forecast"),
        F.col("_fit.p").alias("p"), F.col("_fit.d").alias("d"), F.col("_fit.q").alias("q"),
        F.col("_fit.status").alias("status"))


def latest_window_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest full window forecast with the automatic ARIMA model."""
    w = _windows(spark, tables_dir)
    latest = (w.groupBy("symbol")
              .agg(F.max_by(F.struct("event_ts", "past_30"), "event_ts").alias("_w"))
              .select("symbol", "_w.event_ts", "_w.past_30"))
    fitted = fc.spread_for_fitting(latest, ["symbol"]).withColumn(
        "_fit", fc.arima_fit(F.col("past_30"), HORIZON, MIN_HISTORY))
    return fitted.select("symbol", "event_ts", "past_30", F.col("_fit.forecast").alias("forecast"))
