"""Checks of what the live service has published against the stored ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.timecols import plus_seconds

VALUES = ["open", "high", "low", "close", "vol"]
TOLERANCE = 1e-9        # of the larger magnitude
TASK_STEPS = 500_000    # forecast steps scored in a task


def finite(x: Column) -> Column:
    """Whether a value is a number other than NaN and the infinities; false for null."""
    return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))


def differ(a: Column, b: Column) -> Column:
    """Whether two values are further apart than rounding explains, or only one is null."""
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))


def bar_corrections(recomputed: DataFrame, published: DataFrame) -> DataFrame:
    """Recomputed bars that the published table lacks (``missing``) or holds with other values (``changed``)."""
    held = published.select("symbol", "event_ts", F.struct(*VALUES).alias("_held"))
    rows = recomputed.join(held, ["symbol", "event_ts"], "left")
    changed = F.lit(False)
    for value in VALUES:
        changed = changed | differ(F.col(value), F.col(f"_held.{value}"))
    reason = F.when(F.col("_held").isNull(), "missing").when(changed, "changed")
    return rows.withColumn("reason", reason).where("reason is not null").select("symbol", "event_ts", "reason", *VALUES)


def published_errors(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """How far each published forecast missed the closes traded later, beside a repeated last close.

    Element ``i`` predicts the close of the bar that ends ``i`` bar durations
    after ``t``.  Forecasts without anything to score keep their row.
    """
    last = F.element_at("past_30", -1)
    rows = forecasts.select(
        "symbol", "t", F.when(F.size("past_30") > 0, F.when(finite(last), last)).alias("_last"), "bar_duration_seconds",
        F.posexplode_outer("forecast").alias("_i", "_value"))
    rows = rows.select("symbol", "t", "_last", F.when(finite(F.col("_value")), F.col("_value")).alias("_value"),
                       plus_seconds(F.col("t"), F.col("_i") * F.col("bar_duration_seconds")).alias("_at"))
    closes = bars.where(finite(F.col("close"))).select("symbol", F.col("event_ts").alias("_at"), "close")
    scored = rows.join(closes, ["symbol", "_at"], "left").withColumn("_close", F.when(F.col("_value").isNotNull(), F.col("close")))
    return scored.groupBy("symbol", "t").agg(
        F.count("_value").cast("int").alias("n_values"), F.count("_close").cast("int").alias("n_scored"),
        F.avg(F.abs(F.col("_value") - F.col("_close"))).alias("mae"),
        F.avg(F.abs(F.col("_last") - F.col("_close"))).alias("mae_last"))


def step_errors(windows: DataFrame, bars: DataFrame, methods: list[str], *, n_steps: int = 0) -> DataFrame:
    """Mean error of several forecasts per symbol and step.

    ``windows`` holds ``symbol``, ``last_bar_ts`` and an array of forecasts for each
    method.  Step ``h`` is scored against the bar that ends ``h`` seconds after
    the last bar seen, where there is one.  NaN forecasts are left out of a
    method's mean.  ``n_steps``, about how many steps all windows have, adds tasks
    where there are many, so that none sorts more than about ``TASK_STEPS``.
    """
    steps = windows.select("symbol", "last_bar_ts", F.posexplode(F.arrays_zip(*methods)).alias("_i", "_value"))
    steps = steps.select("symbol", (F.col("_i") + 1).cast("int").alias("h"), "_value",
                         plus_seconds(F.col("last_bar_ts"), F.col("_i") + 1).alias("event_ts"))
    closes = bars.where(finite(F.col("close"))).select("symbol", "event_ts", "close")
    tasks = -(-n_steps // TASK_STEPS)
    if tasks > int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        steps, closes = (x.repartition(tasks, "symbol", "event_ts") for x in (steps, closes))
    error = {m: F.abs(F.nanvl(F.col(f"_value.{m}"), F.lit(None)) - F.col("close")) for m in methods}
    return steps.join(closes, ["symbol", "event_ts"]).groupBy("symbol", "h").agg(
        F.count("*").alias("n"), *[F.avg(error[m]).alias(f"mae_{m}") for m in methods],
        *[F.count(F.when(error[m].isNull(), 1)).alias(f"failed_{m}") for m in methods])
