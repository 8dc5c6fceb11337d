"""Reports for operating the sensors: a live board of the hottest, and an audit of stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.readings import has_temperature
from streamlens.operators.windows import usable_event_readings, window_start_seconds


def hottest_sensors(readings: DataFrame, size: int = 3600, slide: int = 300, places: int = 10) -> DataFrame:
    """The ``places`` hottest sensors of each sliding window of event time.

    Maxima per step of ``slide`` seconds are taken first, so the rows that are copied into
    several windows are few.  Ties go to the id that comes first in code-point order.
    """
    steps = usable_event_readings(readings).groupBy("id", window_start_seconds("timestamp", slide).alias("step")) \
                                           .agg(F.max("temperature").alias("temperature"))
    starts = F.sequence(F.col("step") - F.lit(size - slide), F.col("step"), F.lit(slide).cast("bigint"))
    windows = steps.select("id", "temperature", F.explode(starts).alias("start")) \
                   .groupBy("start", "id").agg(F.max("temperature").alias("max_temperature"))
    order = Window.partitionBy("start").orderBy(F.desc("max_temperature"), "id")
    return windows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select(
        F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + F.lit(size)).alias("window_end"),
        "place", "id", "max_temperature")


def audit_store(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each sensor's stored temperature (``id``, ``temp``) with its readings.

    ``behind`` counts the readings after the last one equal to the stored value; it is
    null if none is.  ``status`` is missing, unseen, current or outdated.
    """
    usable = readings.where(has_temperature()).select("seq", "id", "temperature")
    latest = usable.groupBy("id").agg(F.max_by("temperature", "seq").alias("latest_temp"))
    # One row per sensor, whatever the number of its readings.
    equal = usable.join(stored.select("id", "temp"), "id").where((F.col("temperature") == F.col("temp")) & has_temperature("temp")) \
                  .groupBy("id").agg(F.max("seq").alias("last"))
    behind = usable.join(equal, "id").groupBy("id").agg(
        F.count_distinct(F.when(F.col("seq") > F.col("last"), F.col("seq"))).alias("behind"))
    status = F.when(~F.coalesce("stored", F.lit(False)), "missing").when(~F.coalesce("seen", F.lit(False)), "unseen") \
              .when(F.col("behind") == 0, "current").otherwise("outdated")
    return stored.select("id", F.col("temp").alias("stored_temp"), F.lit(True).alias("stored")) \
                 .join(latest.withColumn("seen", F.lit(True)), "id", "full_outer").join(behind, "id", "left") \
                 .select("id", "stored_temp", "latest_temp", "behind", status.alias("status"))
