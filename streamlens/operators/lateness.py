"""What late readings cost: loss at different watermark delays, and the hours that lack some.

A reading is late if its window ends at or before the largest earlier event time minus
the delay.  Its *lag*, that event time minus the end of its window, is therefore the
longest delay at which it is still late.  One pass finds every reading's lag and so
answers all delays at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.readings import has_temperature
from streamlens.operators.watermark import with_watermark_before
from streamlens.operators.windows import window_start_seconds

DELAYS = (0, 1, 5, 15, 60, 300, 900, 3600)


def with_lag(readings: DataFrame, size: int, blocks: int | None = None) -> DataFrame:
    """Readings with an event time, once each, with window start ``_ws`` and ``_lag`` (null for the first)."""
    df = with_watermark_before(readings, 0, blocks).withColumn("_ws", window_start_seconds("timestamp", size))
    return df.withColumn("_lag", F.col("_wm") - F.col("_ws") - F.lit(size)).drop("_wm")


def delay_report(readings: DataFrame, delays: Sequence[int] = DELAYS, size: int = 15, blocks: int | None = None) -> DataFrame:
    """Per delay: late readings and their share, and windows that lose some or all of their readings."""
    lagged = with_lag(readings.select("seq", "id", "timestamp"), size, blocks)
    windows = lagged.groupBy("id", "_ws").agg(
        F.count("*").alias("n"), F.max("_lag").alias("most"),
        F.min(F.coalesce("_lag", F.lit(-2 ** 62))).alias("least"),
        *[F.count_if(F.col("_lag") >= d).alias(f"late_{d}") for d in delays])
    totals = windows.agg(F.sum("n").alias("n"), *[x for d in delays for x in (
        F.sum(f"late_{d}").alias(f"late_{d}"), F.count_if(F.col("most") >= d).alias(f"incomplete_{d}"),
        F.count_if(F.col("least") >= d).alias(f"lost_{d}"))])
    rows = F.array(*[F.struct(
        F.lit(d).cast("bigint").alias("delay_seconds"), F.coalesce(f"late_{d}", F.lit(0)).alias("late_readings"),
        F.coalesce(F.col(f"late_{d}") / F.col("n"), F.lit(0.0)).alias("late_share"),
        F.col(f"incomplete_{d}").alias("incomplete_windows"), F.col(f"lost_{d}").alias("lost_windows")) for d in delays])
    return totals.select(F.inline(rows))


def incomplete_hours(readings: DataFrame, delay: int = 1, size: int = 3600, blocks: int | None = None) -> DataFrame:
    """``id``, window start ``_ws`` and ``missing``: usable readings that a stream with this delay drops as late."""
    lagged = with_lag(readings.select("seq", "id", "timestamp", "temperature"), size, blocks)
    return lagged.where((F.col("_lag") >= delay) & has_temperature()).groupBy("id", "_ws").agg(F.count("*").alias("missing"))
