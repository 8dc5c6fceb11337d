"""Approximate and fitted per-key summaries: distinct counts, quantiles, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.readings import has_temperature
from streamlens.operators.windows import window_start_seconds


def distinct_sensors_per_hour(readings: DataFrame, rsd: float = 0.01, size: int = 3600) -> DataFrame:
    """Estimated distinct ids per event-time hour (HyperLogLog++, mergeable)."""
    src = readings.where(F.col("timestamp").isNotNull()).select(
        "id", window_start_seconds("timestamp", size).alias("_ws"))
    out = src.groupBy("_ws").agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_sensors"))
    return out.select(F.timestamp_seconds("_ws").alias("window_start"),
                      F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
                      "approx_sensors")


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per id: count, and p50 and p95 from a mergeable quantile sketch.

    Rank error is at most ``1 / accuracy`` of the id's readings.
    """
    src = readings.where(has_temperature()).select("seq", "id", "temperature").dropDuplicates(["id", "seq"])
    out = src.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("_q"))
    return out.select("id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def temperature_trend(readings: DataFrame) -> DataFrame:
    """Per id: least-squares slope of temperature against event time in hours.

    ``regr_slope`` keeps centred moments, which merge exactly across
    partitions and avoid the cancellation of raw sums of squares.
    """
    src = readings.where(has_temperature() & F.col("timestamp").isNotNull()).select(
        "seq", "id", "timestamp", "temperature").dropDuplicates(["id", "seq"])
    hours = F.col("timestamp") / F.lit(3600.0)
    out = src.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("temperature"), hours).alias("slope_per_hour"),
        F.avg("temperature").alias("mean_temperature"))
    return out.where(F.col("slope_per_hour").isNotNull())
