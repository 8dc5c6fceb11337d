"""Keyed running aggregates in arrival order, and changelogs built on them.

All take readings with copies still present and remove them inside the
``(key, block)`` partitioning of ``streamlens.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import ordered
from streamlens.operators.readings import has_temperature


def keyed_running_count(readings: DataFrame, key: str = "id", blocks: int | None = None) -> DataFrame:
    """``n`` = number of the key's readings with ``seq`` at most this one."""
    df, o = ordered.prepare(readings.select("seq", key), [key], ["seq"], blocks=blocks)
    return ordered.with_row_number(df, o, "n").select("seq", key, "n")


def global_running_count(readings: DataFrame, blocks: int | None = None) -> DataFrame:
    """``n`` = number of readings of any key with ``seq`` at most this one."""
    df, o = ordered.prepare(readings.select("seq"), [], ["seq"], blocks=blocks)
    return ordered.with_row_number(df, o, "n").select("seq", "n")


def rolling_max_reading(readings: DataFrame, blocks: int | None = None) -> DataFrame:
    """Per reading, the key's reading with the highest temperature so far.

    Ties go to the earlier reading: the running maximum is taken over
    ``(temperature, -seq)``.
    """
    src = readings.where(has_temperature()).select("seq", "id", "timestamp", "temperature")
    df, o = ordered.prepare(src, ["id"], ["seq"], blocks=blocks)
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"),
                    F.col("timestamp").alias("ts"))
    df = ordered.with_running(df, o, "_best", best, "max")
    return df.select(
        "seq", "id",
        (-F.col("_best.neg_seq")).alias("max_seq"),
        F.col("_best.ts").alias("max_timestamp"),
        F.col("_best.t").alias("max_temperature"),
    )


def rolling_max_latest_time(readings: DataFrame, blocks: int | None = None) -> DataFrame:
    """Per reading, its own timestamp with the key's maximum temperature so far."""
    src = readings.where(has_temperature()).select("seq", "id", "timestamp", "temperature")
    df, o = ordered.prepare(src, ["id"], ["seq"], blocks=blocks)
    df = ordered.with_running(df, o, "max_temperature", F.col("temperature"), "max")
    return df.select("seq", "id", "timestamp", "max_temperature")


def changelog(counts: DataFrame) -> DataFrame:
    """Running counts (``seq, id, n``) as add and withdraw messages; works on tables and streams.

    The first reading of a key adds count 1; each later one withdraws the
    previous count and adds the new one.
    """
    msgs = F.when(
        F.col("n") == 1,
        F.array(F.struct(F.lit(True).alias("is_add"), F.col("n").alias("cnt"))),
    ).otherwise(F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("n") - 1).alias("cnt")),
        F.struct(F.lit(True).alias("is_add"), F.col("n").alias("cnt")),
    ))
    return counts.select("seq", "id", F.inline(msgs)).select("seq", "is_add", "id", "cnt")


def level_counts(moves: DataFrame, before: DataFrame, blocks: int | None = None) -> DataFrame:
    """Sensors per level as withdraw and add messages, from moves between levels.

    ``moves`` has ``seq``, ``old_level`` (null for a sensor's first one) and ``level``;
    ``before`` the ``sensors`` per ``level`` ahead of the first move.
    """
    steps = moves.selectExpr("seq", "stack(2, level, 1, old_level, -1) AS (level, step)")
    df, o = ordered.prepare(steps, ["level"], ["seq"], blocks=blocks)
    now = ordered.with_running(df, o, "now", F.col("step"), "sum").join(F.broadcast(before), "level", "left")
    counts = now.withColumn("now", F.expr("now + coalesce(sensors, 0)")).drop("sensors")
    return counts.selectExpr("seq", "level", "stack(2, false, now - step, true, now) AS (is_add, sensors)").where("sensors > 0")


def retract_changelog_counts(readings: DataFrame, blocks: int | None = None) -> DataFrame:
    """The per-key count as add and withdraw messages, one step per reading."""
    return changelog(keyed_running_count(readings, blocks=blocks))


def keyed_history_and_max(readings: DataFrame) -> DataFrame:
    """Per key: all temperatures in arrival order, last timestamp, maximum.

    The list holds every reading of the key (null and NaN included), so its
    size grows with the key; the timestamp and maximum are mergeable
    aggregates computed map-side.
    """
    once = readings.select("seq", "id", "timestamp", "temperature").dropDuplicates(["id", "seq"])
    return once.groupBy("id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("seq", "temperature"))),
            lambda x: x["temperature"],
        ).alias("temperatures"),
        F.max_by("timestamp", "seq").alias("last_timestamp"),
        F.max(F.when(has_temperature(), F.col("temperature"))).alias("max_temperature"),
    )


def count_per_key(readings: DataFrame, key: str = "id") -> DataFrame:
    """Readings per key, each reading counted once."""
    return readings.select("seq", key).dropDuplicates([key, "seq"]).groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"))
