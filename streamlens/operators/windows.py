"""Time, session, count and row windows per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators import ordered
from streamlens.operators.readings import has_temperature


def window_start_seconds(seconds: str | Column, size: int) -> Column:
    """Start of the epoch-aligned, half-open ``size``-second window holding ``seconds``."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return s - F.pmod(s, F.lit(size))


def usable_event_readings(readings: DataFrame) -> DataFrame:
    """Readings with a temperature and an event time, one row per seq."""
    return readings.where(has_temperature() & F.col("timestamp").isNotNull())


def tumbling(readings: DataFrame, size: int, aggs: list[Column], key: str = "id",
             copies_count: bool = True) -> DataFrame:
    """Group usable readings by key and event-time window of ``size`` seconds.

    Adds ``window_start`` and ``window_end`` (UTC timestamps).  Copies are
    removed by ``(key, window, seq)`` first, unless ``copies_count`` is false:
    minima and maxima are the same with copies, and need one small shuffle only.
    """
    src = usable_event_readings(readings).withColumn("_ws", window_start_seconds("timestamp", size))
    once = src.dropDuplicates([key, "_ws", "seq"]) if copies_count else src
    out = once.groupBy(key, "_ws").agg(*aggs)
    return out.withColumn("window_start", F.timestamp_seconds("_ws")).withColumn(
        "window_end", F.timestamp_seconds(F.col("_ws") + F.lit(size))).drop("_ws")


def tumbling_max(readings: DataFrame, size: int = 15) -> DataFrame:
    """Max temperature and the timestamp of the last-arriving reading per window."""
    out = tumbling(readings, size, [
        F.max("temperature").alias("max_temperature"),
        F.max_by("timestamp", "seq").alias("last_timestamp"),
    ], copies_count=False)
    return out.select("id", "window_start", "window_end", "max_temperature", "last_timestamp")


def tumbling_min(readings: DataFrame, size: int = 15) -> DataFrame:
    out = tumbling(readings, size, [F.min("temperature").alias("min_temperature")], copies_count=False)
    return out.select("id", "window_start", "window_end", "min_temperature")


def tumbling_count_avg(readings: DataFrame, size: int = 10) -> DataFrame:
    out = tumbling(readings, size, [
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")])
    return out.select("id", "window_end", "cnt", "avg_temp")


def tumbling_stats(readings: DataFrame, size: int = 3600) -> DataFrame:
    out = tumbling(readings, size, [
        F.count(F.lit(1)).alias("cnt"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temp"),
    ])
    return out.select("id", "window_start", "window_end", "cnt", "min_temperature",
                      "max_temperature", "avg_temp")


def processing_time_tumbling_min(readings: DataFrame, size: str = "15 seconds") -> DataFrame:
    """Minimum per key and window of the arrival clock (microsecond precision)."""
    src = readings.where(has_temperature()).select("id", "temperature", "arrived_at")
    out = src.withColumn("_w", F.window("arrived_at", size)).groupBy("id", "_w").agg(F.min("temperature").alias("min_temperature"))
    return out.select("id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "min_temperature")


def sessions(readings: DataFrame, clock: str, order: list[str], block_on: str, gap: int,
             blocks: int | None = None) -> DataFrame:
    """Per key, sessions of ``clock`` (bigint) separated by more than ``gap``.

    Readings exactly ``gap`` apart share a session; a session ends at its
    last reading plus ``gap``.  A reading starts a session when the gap to
    the key's previous reading exceeds ``gap``; its session is named by the
    latest start at or before it (a running maximum), and sessions are then
    ordinary aggregates.  Output: ``id, start_clock, end_clock, cnt,
    min_temperature``.
    """
    src = readings.where(has_temperature()).select("seq", "id", "temperature", clock, *[
        c for c in order if c not in ("seq", clock)])
    df, o = ordered.prepare(src, ["id"], order, block_on=block_on, blocks=blocks)
    df = ordered.with_previous(df, o, {"_prev_clock": clock})
    starts = F.col("_prev_clock").isNull() | (F.col(clock) - F.col("_prev_clock") > gap)
    df = ordered.with_running(df, o, "_session", F.when(starts, F.col(clock)), "max")
    return df.groupBy("id", "_session").agg(
        (F.max(clock) + F.lit(gap)).alias("end_clock"),
        F.count(F.lit(1)).alias("cnt"),
        F.min("temperature").alias("min_temperature"),
    ).withColumnRenamed("_session", "start_clock")


def processing_time_sessions(readings: DataFrame, gap_seconds: int = 60,
                             blocks: int | None = None) -> DataFrame:
    src = readings.withColumn("_clock", F.unix_micros("arrived_at"))
    out = sessions(src, "_clock", ["_clock", "seq"], "seq", gap_seconds * 1_000_000, blocks)
    return out.select("id", F.timestamp_micros("start_clock").alias("session_start"),
                      F.timestamp_micros("end_clock").alias("session_end"), "cnt", "min_temperature")


def event_time_sessions(readings: DataFrame, gap_seconds: int = 60,
                        blocks: int | None = None) -> DataFrame:
    src = readings.where(F.col("timestamp").isNotNull())
    out = sessions(src, "timestamp", ["timestamp", "seq"], "timestamp", gap_seconds, blocks)
    return out.select("id", F.timestamp_seconds("start_clock").alias("session_start"),
                      F.timestamp_seconds("end_clock").alias("session_end"), "cnt", "min_temperature")


def count_window_min(readings: DataFrame, size: int = 10, slide: int = 2,
                     blocks: int | None = None) -> DataFrame:
    """At every ``slide``-th reading of a key, the minimum of its last ``size``."""
    src = readings.where(has_temperature()).select("seq", "id", "temperature")
    df, o = ordered.prepare(src, ["id"], ["seq"], blocks=blocks)
    df = ordered.with_row_number(df, o, "n")
    df = ordered.with_last_values(df, o, "_before", "temperature", size - 1)
    df = df.where(F.col("n") % slide == 0)
    low = F.least(F.col("temperature"), F.array_min("_before"))
    return df.select("seq", "id", "n", low.alias("min_temperature"))


def over_rows_count_avg(readings: DataFrame, preceding: int = 2,
                        blocks: int | None = None) -> DataFrame:
    """Per reading: count and mean over it and up to ``preceding`` earlier rows.

    Rows of a key are in event-time order, ties by seq.
    """
    src = usable_event_readings(readings).select("seq", "id", "timestamp", "temperature")
    df, o = ordered.prepare(src, ["id"], ["timestamp", "seq"], block_on="timestamp",
                            blocks=blocks)
    df = ordered.with_last_values(df, o, "_before", "temperature", preceding)
    total = F.aggregate("_before", F.lit(0.0), lambda a, x: a + x) + F.col("temperature")
    cnt = (F.size("_before") + 1).cast("long")
    return df.select("seq", "id", "timestamp", cnt.alias("cnt"), (total / cnt).alias("avg_temp"))
