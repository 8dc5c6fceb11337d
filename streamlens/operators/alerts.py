"""Keyed alerts and timers: jump alerts, rising-temperature alerts, timer ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import ordered
from streamlens.operators.readings import has_temperature
from streamlens.operators.rises import SMALLEST_POSITIVE_DOUBLE, fired_deadlines, with_runs


def jump_alerts(readings: DataFrame, threshold: float = 10.0, blocks: int | None = None) -> DataFrame:
    """Readings that differ from the key's previous reading by more than ``threshold``."""
    src = readings.where(has_temperature()).select("seq", "id", "temperature")
    df, o = ordered.prepare(src, ["id"], ["seq"], blocks=blocks)
    df = ordered.with_previous(df, o, {"prev_temperature": "temperature"})
    return df.where(F.abs(F.col("temperature") - F.col("prev_temperature")) > threshold).select(
        "seq", "id", "prev_temperature", "temperature")


def rising_alerts(readings: DataFrame, clock: str, order: list[str], block_on: str,
                  interval: int, initial_last: float = SMALLEST_POSITIVE_DOUBLE,
                  blocks: int | None = None) -> DataFrame:
    """Alert when a key's value rises and then does not fall for ``interval``.

    ``clock`` is a bigint column in the unit of ``interval`` that never
    decreases along ``order`` within a key.  Per key the state is the last
    value and an optional deadline.  At a reading with clock c: a deadline
    before c fires; then a rise without a deadline arms ``c + interval``, a
    fall with a deadline cancels it; then last becomes the value.  Deadlines
    still armed at the end fire.

    Output columns: ``arm_seq, id, armed_clock, fired_clock``.
    """
    runs, o = with_runs(readings, clock, order, block_on, initial_last, blocks)
    return fired_deadlines(runs, o, clock, interval).select(
        F.col("seq").alias("arm_seq"), "id", F.col("clock").alias("armed_clock"), (F.col("clock") + F.lit(interval)).alias("fired_clock"))


def rising_alerts_processing_time(readings: DataFrame, interval_seconds: int = 10,
                                  blocks: int | None = None) -> DataFrame:
    """Rising alerts on the arrival clock (microseconds), in arrival order."""
    src = readings.withColumn("_clock", F.unix_micros("arrived_at"))
    out = rising_alerts(src, "_clock", ["seq"], "seq", interval_seconds * 1_000_000,
                        blocks=blocks)
    return out.select("arm_seq", "id", F.timestamp_micros("armed_clock").alias("armed_at"),
                      F.timestamp_micros("fired_clock").alias("fired_at"))


def rising_alerts_event_time(readings: DataFrame, interval_seconds: int = 10,
                             blocks: int | None = None) -> DataFrame:
    """Rising alerts on event time (seconds), ordered by timestamp then seq."""
    src = readings.where(F.col("timestamp").isNotNull())
    out = rising_alerts(src, "timestamp", ["timestamp", "seq"], "timestamp", interval_seconds,
                        blocks=blocks)
    return out.select("arm_seq", "id", F.timestamp_seconds("armed_clock").alias("armed_at"),
                      F.timestamp_seconds("fired_clock").alias("fired_at"))


def timer_ticks(readings: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Emit 1 per reading and 10 per distinct timer (key, arrival + delay).

    Timers of one key at the same millisecond collapse into one.
    """
    once = readings.select("seq", "id", "arrived_at").dropDuplicates(["seq"])
    elements = once.select(F.lit("element").alias("kind"), "seq", "id",
                           F.col("arrived_at").alias("at"), F.lit(1).alias("value"))
    due = F.timestamp_millis(F.unix_millis("arrived_at") + F.lit(delay_seconds * 1000))
    timers = readings.select("id", due.alias("at")).distinct().select(
        F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"), "id", "at",
        F.lit(10).alias("value"))
    return elements.unionByName(timers)
