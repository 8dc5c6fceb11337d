"""Streaming jobs over replays of the stored tables.

Each job lands its input table in arrival order, takes it in through Spark's file
stream with saved progress, and returns what it wrote as a table.  Folders are new ones
below the session's checkpoint root.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import alerts, lateness, running, windows
from streamlens.session import new_work_dir, stored
from streamlens.sinks.files import replace_rows
from streamlens.sources import tables
from streamlens.sources.replay import landed_stream, replay
from streamlens.streaming import jobs, keyed
from streamlens.streaming.batches import read_batches

#: The column that orders each table's rows by arrival.
ARRIVAL = {"readings": "seq", "sensor_messages": "timestamp", "text_lines": "line_id"}


def _replayed(spark: SparkSession, base: str, name: str, parts: int, run: Callable[[DataFrame, str, str], object]) -> str:
    """Call ``run(stream, work, checkpoint)`` after each part of table ``name`` has landed; returns ``work``."""
    work = new_work_dir(spark, name)
    landing = os.path.join(work, "landing")
    replay(tables.read_table(spark, base, name), landing, ARRIVAL[name], parts,
           lambda: run(landed_stream(spark, landing, tables.SCHEMAS[name]), work, os.path.join(work, "checkpoint")))
    return work


def replay_readings_stream(spark: SparkSession, base: str) -> DataFrame:
    work = _replayed(spark, base, "readings", 1, lambda stream, work, saved: jobs.replay_readings(stream, f"{work}/out", saved))
    return read_batches(spark, f"{work}/out", tables.READINGS)


def append_only_stream_export(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    work = _replayed(spark, base, "readings", 1, lambda stream, work, saved: jobs.export_sensor(stream, f"{work}/out", saved, sensor))
    return read_batches(spark, f"{work}/out", "seq bigint, id string, temperature double")


def event_time_window_job(spark: SparkSession, base: str, parts: int = 1) -> DataFrame:
    work = _replayed(spark, base, "readings", parts, lambda stream, work, saved: jobs.event_time_windows(stream, work, saved, 15, 1))
    return jobs.read_event_time_windows(spark, work)


def hourly_sensor_stats_stream(spark: SparkSession, base: str, delay: int = 1, parts: int = 2) -> DataFrame:
    """Hourly statistics per sensor from a stream that drops late readings."""
    work = _replayed(spark, base, "readings", parts, lambda stream, work, saved: jobs.event_time_windows(
        stream, work, saved, 3600, delay, jobs.STATISTICS))
    return jobs.read_event_time_windows(spark, work, jobs.STATISTICS)


def repair_hourly_stats(stats: str, readings: DataFrame, delay: int = 1) -> DataFrame:
    """Recompute the hours in which a stream with this ``delay`` dropped readings, and replace them.

    ``stats`` is the folder of the stored statistics, partitioned by ``day``.  Returns the
    repaired hours with the number of readings that each one was ``missing``.
    """
    late = lateness.incomplete_hours(readings, delay)
    hour = windows.window_start_seconds("timestamp", 3600)
    affected = readings.withColumn("_ws", hour).join(late.select("id", "_ws"), ["id", "_ws"], "left_semi")
    missing = late.select("id", F.timestamp_seconds("_ws").alias("window_start"), "missing")
    repaired = windows.tumbling_stats(affected, 3600).join(missing, ["id", "window_start"]) \
                      .withColumn("day", F.to_date("window_start"))
    replace_rows(stats, repaired.drop("missing"), ["id", "window_start"], "day")
    return repaired.select("id", "window_start", "window_end", "missing", "cnt", "min_temperature", "max_temperature", "avg_temp")


def hourly_stats_repair(spark: SparkSession, base: str, delay: int = 1) -> DataFrame:
    """Store the streamed hourly statistics, repair them, and return the repaired hours."""
    stats = os.path.join(new_work_dir(spark, "hourly_stats"), "stats")
    hourly_sensor_stats_stream(spark, base, delay, parts=1).withColumn("day", F.to_date("window_start")) \
        .write.partitionBy("day").parquet(stats)
    return repair_hourly_stats(stats, tables.readings(spark, base), delay)


def sensor_alert_stream(spark: SparkSession, base: str, parts: int = 2) -> DataFrame:
    """Jumps and lasting rises of all sensors, from one stream job into one alert table."""
    work = _replayed(spark, base, "readings", parts, lambda stream, work, saved: keyed.append_to(
        keyed.sensor_alerts(stream), f"{work}/alerts", saved, "sensor_alerts"))
    return spark.read.schema(keyed.ALERTS).parquet(f"{work}/alerts").union(keyed.open_deadlines(spark, f"{work}/checkpoint"))


def silent_sensor_alerts(spark: SparkSession, base: str, limit_seconds: int = 60, parts: int = 2) -> DataFrame:
    """Sensors that sent nothing for ``limit_seconds``, with the time of their return if there was one."""
    work = _replayed(spark, base, "readings", parts, lambda stream, work, saved: keyed.append_to(
        keyed.silent_sensors(stream, limit_seconds), f"{work}/alerts", saved, "silent_sensors"))
    return keyed.silences(spark, f"{work}/alerts", f"{work}/checkpoint", limit_seconds)


def sensor_level_changelog(spark: SparkSession, base: str, parts: int = 2) -> DataFrame:
    """Every change of the number of sensors that read high and that read low."""
    work = _replayed(spark, base, "readings", parts, jobs.level_changelog)
    return read_batches(spark, f"{work}/changelog", "seq bigint, level string, is_add boolean, sensors bigint")


def live_sensor_table(spark: SparkSession, base: str, parts: int = 2) -> DataFrame:
    """One current row per sensor of the readings in the message log."""
    found = []
    _replayed(spark, base, "sensor_messages", parts, lambda *job: found.append(jobs.live_sensor_table(*job)))
    return found[-1]


def running_readings_stream(spark: SparkSession, base: str, parts: int) -> DataFrame:
    """Each reading's number within its sensor, the temperature before it, and whether it jumped."""
    work = _replayed(spark, base, "readings", parts, lambda stream, work, saved: keyed.append_to(
        keyed.running_readings(stream), f"{work}/counts", saved, f"running_readings_{parts}"))
    return spark.read.schema(keyed.COUNTED).parquet(f"{work}/counts")


def parity_differences(streamed: DataFrame, counts: DataFrame, jumps: DataFrame) -> DataFrame:
    """Rows by which streamed running counts and jumps differ from their table forms, ``counts`` and ``jumps``.

    ``problem`` says what differs, and ``side`` whether the row is only in the stream or the table.
    """
    pairs = {
        "count": (streamed.select("seq", "id", "n"), counts),
        "jump": (streamed.where("alert").select("seq", "id", "prev_temperature", "temperature"), jumps),
    }
    out = None
    for problem, (left, right) in pairs.items():
        both = left.withColumn("extra", F.lit(1)).union(right.withColumn("extra", F.lit(-1)))
        apart = both.groupBy(left.columns).agg(F.sum("extra").alias("extra")).where("extra <> 0")
        part = apart.select(F.lit(problem).alias("problem"), F.when(F.col("extra") > 0, "stream").otherwise("table").alias("side"), "seq", "id")
        out = part if out is None else out.union(part)
    return out


def replay_batch_parity(spark: SparkSession, base: str) -> DataFrame:
    """Running counts and jumps of the readings streamed in 1, 2 and many batches.

    Raises an error that names the first rows if a replay differs from the table form.
    """
    readings, replays, out = tables.readings(spark, base), {"1": 1, "2": 2, "many": 3}, None
    with ThreadPoolExecutor() as pool:  # the replays do not depend on each other
        found = list(pool.map(lambda parts: running_readings_stream(spark, base, parts), replays.values()))
    # All replays are compared with the same tables, which are worked out once.
    table_forms = stored(running.keyed_running_count(readings), "counts"), stored(alerts.jump_alerts(readings), "jumps")
    for batches, streamed in zip(replays, found):
        if wrong := parity_differences(streamed, *table_forms).take(5):
            raise ValueError(f"replay in {batches} batches differs from the table form: {wrong}")
        part = streamed.select(F.lit(batches).alias("batches"), "seq", "id", "n", "temperature", "prev_temperature", "alert")
        out = part if out is None else out.union(part)
    return out


def running_word_count_stream(spark: SparkSession, base: str, parts: int = 1) -> DataFrame:
    """Running word count as a stream over the text lines, in line order."""
    work = _replayed(spark, base, "text_lines", parts, jobs.running_word_counts)
    return read_batches(spark, f"{work}/counts", "line_id bigint, pos int, word string, count bigint")


TOPIC_READINGS = "partition int, offset bigint, id string, timestamp bigint, temperature double"
REJECTED = "partition int, offset bigint, value binary"
RELAYED = "partition int, offset bigint, topic string, value string"


def _topic_ingest(spark: SparkSession, base: str, parts: int) -> str:
    return _replayed(spark, base, "sensor_messages", parts, lambda stream, work, saved: jobs.ingest_topic(
        stream, f"{work}/readings", f"{work}/quarantine", saved))


def ingest_sensor_topic(spark: SparkSession, base: str) -> DataFrame:
    """Readings that the topic ingest wrote."""
    return read_batches(spark, f"{_topic_ingest(spark, base, 1)}/readings", TOPIC_READINGS)


def rejected_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that the topic ingest put into quarantine."""
    return read_batches(spark, f"{_topic_ingest(spark, base, 1)}/quarantine", REJECTED)


def resumable_topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Readings of a topic ingest that stopped half way and went on from its saved progress."""
    return read_batches(spark, f"{_topic_ingest(spark, base, 2)}/readings", TOPIC_READINGS)


def topic_render_relay(spark: SparkSession, base: str) -> DataFrame:
    work = _replayed(spark, base, "sensor_messages", 1, lambda stream, work, saved: jobs.relay_rendered(stream, f"{work}/sinktest", saved))
    return read_batches(spark, f"{work}/sinktest", RELAYED)


def topic_csv_filter_relay(spark: SparkSession, base: str) -> DataFrame:
    work = _replayed(spark, base, "sensor_messages", 1, lambda stream, work, saved: jobs.relay_csv_filter(stream, f"{work}/sinktest", saved))
    return read_batches(spark, f"{work}/sinktest", RELAYED)
