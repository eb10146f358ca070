"""Defaults and session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Pipeline defaults: bar interval (s), watermark delay (s), rolling window
# length (bars), forecast horizon (steps), minimum history for a forecast.
BAR_SECONDS = 1
WATERMARK_SECONDS = 5
WINDOW_BARS = 30
HORIZON = 30
MIN_HISTORY = 10

# Retention of the serving views: bars and forecasts kept per symbol.
RECENT_BARS = 100
RECENT_FORECASTS = 60

# Topic names used by the live pipeline.
TICK_TOPIC = "raw-ticks"
BAR_TOPIC = "ohlcv-ticks"
FORECAST_TOPIC = "feature-ticks"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    when neither is set and Spark runs in local mode is a private temporary
    folder created and registered, so that tests and laptops work; on a
    cluster an unset checkpoint dir is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="barforge-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def ship_by_value() -> None:
    """Send this package's code with each Python task instead of importing it there.

    Python UDFs and state functions defined here then run on workers that
    have only NumPy, pandas and PyArrow, with no installed copy of the package.
    """
    import barforge
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(barforge)
