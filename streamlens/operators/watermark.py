"""The global event-time watermark and the readings it drops as late.

The watermark is global, not per key: after each reading (in arrival
order) it is the largest event time seen so far minus the delay.  Computed
as a running maximum over arrival blocks, so no single task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import ordered
from streamlens.operators.windows import window_start_seconds


def watermarks(readings: DataFrame, delay_seconds: int = 1, blocks: int | None = None) -> DataFrame:
    """``seq, watermark``: largest timestamp among readings up to this one, minus the delay."""
    df, o = ordered.prepare(readings.select("seq", "timestamp"), [], ["seq"], blocks=blocks)
    df = ordered.with_running(df, o, "_max", F.col("timestamp"), "max")
    return df.select("seq", F.timestamp_seconds(F.col("_max") - F.lit(delay_seconds)).alias("watermark"))


def with_watermark_before(readings: DataFrame, delay_seconds: int = 1,
                          blocks: int | None = None) -> DataFrame:
    """Readings with a timestamp, each with the watermark before it (seconds)."""
    src = readings.where(F.col("timestamp").isNotNull())
    df, o = ordered.prepare(src, [], ["seq"], blocks=blocks)
    df = ordered.with_running(df, o, "_max_before", F.col("timestamp"), "max", inclusive=False)
    return df.withColumn("_wm", F.col("_max_before") - F.lit(delay_seconds)).drop("_max_before")


def late_flags(readings: DataFrame, size: int = 15, delay_seconds: int = 1,
               blocks: int | None = None) -> DataFrame:
    """Adds ``_we`` (window end, seconds), ``_wm`` and ``_late``.

    A reading is late when its window ends at or before the watermark before
    it; a reading behind the watermark whose window is still open is kept.
    """
    df = with_watermark_before(readings, delay_seconds, blocks)
    df = df.withColumn("_we", window_start_seconds("timestamp", size) + F.lit(size))
    return df.withColumn("_late", F.coalesce(F.col("_we") <= F.col("_wm"), F.lit(False)))


def late_readings(readings: DataFrame, size: int = 15, delay_seconds: int = 1,
                  blocks: int | None = None) -> DataFrame:
    df = late_flags(readings.select("seq", "id", "timestamp"), size, delay_seconds, blocks)
    return df.where("_late").select(
        "seq", "id", "timestamp", F.timestamp_seconds("_we").alias("window_end"),
        F.timestamp_seconds("_wm").alias("watermark"))


def on_time_window_max(readings: DataFrame, size: int = 15, delay_seconds: int = 1,
                       blocks: int | None = None) -> DataFrame:
    """Per key and window: max temperature and last-arriving timestamp, late rows dropped."""
    from streamlens.operators.readings import has_temperature

    df = late_flags(readings.select("seq", "id", "timestamp", "temperature"), size, delay_seconds,
                    blocks)
    kept = df.where(~F.col("_late") & has_temperature())
    out = kept.groupBy("id", "_we").agg(
        F.max("temperature").alias("max_temperature"),
        F.max_by("timestamp", "seq").alias("last_timestamp"))
    return out.select("id", F.timestamp_seconds(F.col("_we") - F.lit(size)).alias("window_start"),
                      F.timestamp_seconds("_we").alias("window_end"), "max_temperature", "last_timestamp")
