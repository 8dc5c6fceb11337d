"""Streaming jobs.  Each takes a streaming DataFrame and output locations,
runs until the available input is processed, and leaves its results in
batch folders that can be read back as one table.

Copies of a reading (same seq) must arrive in the same micro-batch; they are
removed inside it without keeping state.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import render_reading
from streamlens.operators import ingest, running, watermark, words
from streamlens.operators.readings import has_temperature
from streamlens.sinks.payloads import csv_line
from streamlens.streaming import keyed
from streamlens.streaming.batches import batch_path, read_batches, run_to_end, write_batch
from streamlens.streaming.merged import MergedTable, named


def _start(stream: DataFrame, fn, checkpoint: str, name: str):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(availableNow=True).start()


def replay_readings(stream: DataFrame, out: str, checkpoint: str, timeout: float | None = None) -> None:
    """Land the replayed readings, one row per seq, in ``out``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.dropDuplicates(["seq"]), out, batch_id)
    run_to_end(_start(stream, batch, checkpoint, "replay_readings"), timeout)


def export_sensor(stream: DataFrame, out: str, checkpoint: str, sensor: str = "sensor_1",
                  timeout: float | None = None) -> None:
    """Append-only export of one sensor's ``(seq, id, temperature)`` to ``out``."""
    selected = stream.where(F.col("id") == sensor).select("seq", "id", "temperature")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.dropDuplicates(["seq"]), out, batch_id)
    run_to_end(_start(selected, batch, checkpoint, "export_sensor"), timeout)


def ingest_topic(stream: DataFrame, out: str, quarantine: str, checkpoint: str, topic: str = "sensor",
                 timeout: float | None = None) -> None:
    """Parse topic records into readings; bad records go to ``quarantine``.

    Both outputs are written per batch and replaced on a re-run, so a job
    stopped at any point and restarted from its checkpoint ends with every
    record written exactly once.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = ingest.topic_records(df, topic).persist()
        try:
            write_batch(parsed.where("_p.ok").select("partition", "offset", "_p.id", "_p.timestamp",
                                                     "_p.temperature"), out, batch_id)
            write_batch(parsed.where(~F.col("_p.ok")).select("partition", "offset", "value"),
                        quarantine, batch_id)
        finally:
            parsed.unpersist()
    run_to_end(_start(stream, batch, checkpoint, "ingest_topic"), timeout)


def relay_rendered(stream: DataFrame, out: str, checkpoint: str, topic: str = "sensor",
                   target: str = "sinktest", timeout: float | None = None) -> None:
    """Topic-to-topic relay: parse, render as display text, publish to ``target``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        records = ingest.topic_records(df, topic).where("_p.ok")
        write_batch(records.select("partition", "offset", F.lit(target).alias("topic"),
                                   render_reading("_p.id", "_p.timestamp", "_p.temperature").alias("value")),
                    out, batch_id)
    run_to_end(_start(stream, batch, checkpoint, "relay_rendered"), timeout)


def relay_csv_filter(stream: DataFrame, out: str, checkpoint: str, sensor: str = "sensor_1",
                     topic: str = "sensor", target: str = "sinktest", timeout: float | None = None) -> None:
    """Topic-to-topic table relay: keep one sensor, publish ``id,temperature`` CSV.

    Each batch is the named table ``sensor_input``, and its selection ``sensor_output``.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        records = ingest.topic_records(df, topic).where("_p.ok")
        records.select("partition", "offset", "_p.id", "_p.timestamp", "_p.temperature").createOrReplaceTempView("sensor_input")
        df.sparkSession.sql("SELECT partition, offset, id, temperature FROM sensor_input WHERE id = :sensor",
                            args={"sensor": sensor}).createOrReplaceTempView("sensor_output")
        write_batch(df.sparkSession.table("sensor_output").select(
            "partition", "offset", F.lit(target).alias("topic"), csv_line("id", "temperature").alias("value")), out, batch_id)
    run_to_end(_start(stream, batch, checkpoint, "relay_csv_filter"), timeout)


def level_changelog(stream: DataFrame, work: str, checkpoint: str, threshold: float = 30.0) -> None:
    """Add every change of the number of sensors per level to the table ``work/changelog``.

    A batch's moves are written to ``work/moves`` first, so that the state behind them is
    read once however often they are used.
    """
    spark = stream.sparkSession
    levels = MergedTable(spark, os.path.join(work, "levels"), "level string, sensors bigint", ["level"], {"sensors": "sum(sensors)"})
    moved = os.path.join(work, "moves")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, moved, batch_id)
        moves = spark.read.schema(keyed.MOVES).parquet(batch_path(moved, batch_id))
        write_batch(running.level_counts(moves, levels.before(batch_id)), os.path.join(work, "changelog"), batch_id)
        left = moves.where("old_level is not null").selectExpr("old_level level", "-1L sensors")
        levels.add(moves.selectExpr("level", "1L sensors").union(left), batch_id)

    run_to_end(_start(keyed.level_moves(stream, threshold), batch, checkpoint, "level_changelog"))


@dataclass(frozen=True)
class WindowFigures:
    """What a window job computes, as SQL: columns from readings, how partial columns merge, and the final columns."""

    state: str
    partial: dict[str, str]
    merge: dict[str, str]
    result: dict[str, str]
    schema: str


HIGHEST = WindowFigures(
    "max_temperature double, last struct<seq: bigint, timestamp: bigint>",
    {"max_temperature": "max(temperature)", "last": "max(struct(seq, timestamp))"},
    {"max_temperature": "max(max_temperature)", "last": "max(last)"},
    {"max_temperature": "max_temperature", "last_timestamp": "last.timestamp"},
    "max_temperature double, last_timestamp bigint")

STATISTICS = WindowFigures(
    "cnt bigint, min_temperature double, max_temperature double, total double",
    {"cnt": "count(*)", "min_temperature": "min(temperature)", "max_temperature": "max(temperature)", "total": "sum(temperature)"},
    {"cnt": "sum(cnt)", "min_temperature": "min(min_temperature)", "max_temperature": "max(max_temperature)", "total": "sum(total)"},
    {"cnt": "cnt", "min_temperature": "min_temperature", "max_temperature": "max_temperature", "avg_temp": "total / cnt"},
    "cnt bigint, min_temperature double, max_temperature double, avg_temp double")


def event_time_windows(stream: DataFrame, work: str, checkpoint: str, size: int = 15, delay: int = 1,
                       figures: WindowFigures = HIGHEST, timeout: float | None = None) -> None:
    """``figures`` per key and ``size``-second window of event time, late readings dropped.

    The watermark before each reading is the largest earlier event time (across batches)
    minus ``delay``; a reading is dropped when its window ended at or before it.  A window is
    written to ``work/windows`` once the watermark passes its end.  Windows still open at the
    end of the input go to ``work/open``, which the next run replaces.
    """
    spark = stream.sparkSession
    table = MergedTable(spark, os.path.join(work, "state"), f"id string, _we bigint, {figures.state}", ["id", "_we"], figures.merge)
    latest = os.path.join(work, "latest")

    def largest(before: int) -> int | None:
        """The largest event time of the batches before a given one; each batch has one row."""
        seen = read_batches(spark, latest, "max_timestamp bigint, batch_id bigint")
        return seen.where(F.col("batch_id") < before).agg(F.max("max_timestamp")).first()[0]

    def result(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.timestamp_seconds(F.col("_we") - size).alias("window_start"),
                           F.timestamp_seconds("_we").alias("window_end"), *named(figures.result))

    def batch(df: DataFrame, batch_id: int) -> None:
        before = largest(batch_id)
        flagged = watermark.late_flags(df.select("seq", "id", "timestamp", "temperature"), size, delay)
        passed = F.col("_we") <= F.lit(None if before is None else before - delay).cast("bigint")
        kept = flagged.where(~F.col("_late") & ~F.coalesce(passed, F.lit(False)) & has_temperature())
        table.add(kept.groupBy("id", "_we").agg(*named(figures.partial)), batch_id)
        write_batch(df.agg(F.max("timestamp").alias("max_timestamp")), latest, batch_id)
        now = largest(batch_id + 1)
        closed = F.col("_we") <= F.lit(None if now is None else now - delay).cast("bigint")
        if before is not None:  # earlier windows were written by earlier batches
            closed &= F.col("_we") > before - delay
        write_batch(result(table.before(batch_id + 1).where(closed)), os.path.join(work, "windows"), batch_id)

    run_to_end(_start(stream, batch, checkpoint, "event_time_windows"), timeout)
    end = largest(2 ** 62)
    still_open = table.current().where(F.lit(end is None) | (F.col("_we") > F.lit((end or 0) - delay)))
    write_batch(result(still_open), os.path.join(work, "open"), 0)


def read_event_time_windows(spark: SparkSession, work: str, figures: WindowFigures = HIGHEST) -> DataFrame:
    """All windows of an ``event_time_windows`` job: closed ones, and those open at the end of its input."""
    schema = f"id string, window_start timestamp, window_end timestamp, {figures.schema}"
    parts = [read_batches(spark, os.path.join(work, name), schema) for name in ("windows", "open")]
    return parts[0].unionByName(parts[1])


def running_word_counts(stream: DataFrame, work: str, checkpoint: str, timeout: float | None = None) -> str:
    """Streaming running word count: per occurrence, that word's count so far.

    Per batch, occurrences are numbered per word in ``(line_id, pos)`` order
    (block-parallel for common words) and moved on by the word's count from
    earlier batches.  A batch writes only the counts of its own words.  Lines
    must arrive in increasing ``line_id``.
    """
    out = os.path.join(work, "counts")
    totals = MergedTable(stream.sparkSession, os.path.join(work, "totals"), "word string, count bigint", ["word"], {"count": "sum(count)"})

    def batch(df: DataFrame, batch_id: int) -> None:
        before = totals.before(batch_id).withColumnRenamed("count", "before")
        write_batch(words.running_word_count(df).join(before, "word", "left").select(
            "line_id", "pos", "word", (F.col("count") + F.coalesce("before", F.lit(0))).alias("count")), out, batch_id)
        totals.add(words.word_count(df), batch_id)

    run_to_end(_start(stream, batch, checkpoint, "running_word_counts"), timeout)
    return out


LIVE = "id string, cnt bigint, latest struct<at: timestamp, partition: int, offset: bigint, timestamp: bigint, temperature: double>, " \
       "max_temperature double"


def live_sensor_table(stream: DataFrame, work: str, checkpoint: str, topic: str = "sensor", timeout: float | None = None) -> DataFrame:
    """Keep one current row per sensor of the readings in a topic: their number, the latest and the highest.

    The last offset taken from each partition is kept too, and records at or before it
    are left out, so a log that is read again changes nothing.  Records that do not
    parse are skipped; NaN temperatures only count.
    """
    spark = stream.sparkSession
    sensors = MergedTable(spark, os.path.join(work, "sensors"), LIVE, ["id"], {
        "cnt": "sum(cnt)", "latest": "max(latest)", "max_temperature": "max(max_temperature)"})
    positions = MergedTable(spark, os.path.join(work, "positions"), "partition int, last bigint", ["partition"], {"last": "max(last)"})

    def batch(df: DataFrame, batch_id: int) -> None:
        seen = F.broadcast(positions.before(batch_id))  # one row for each partition of the log
        records = df.where(F.col("topic") == topic)
        new = records.join(seen, "partition", "left").where("last is null or offset > last").dropDuplicates(["partition", "offset"])
        reading = ingest.topic_records(new, topic).where("_p.ok").select(
            "_p.id", "_p.temperature", F.struct(F.col("timestamp").alias("at"), "partition", "offset",
                                                F.col("_p.timestamp").alias("timestamp"), F.col("_p.temperature").alias("temperature")).alias("latest"))
        sensors.add(reading.groupBy("id").agg(
            F.count("*").alias("cnt"), F.max(F.when(has_temperature(), F.col("latest"))).alias("latest"),
            F.max(F.when(has_temperature(), F.col("temperature"))).alias("max_temperature")), batch_id)
        positions.add(records.groupBy("partition").agg(F.max("offset").alias("last")), batch_id)

    run_to_end(_start(stream, batch, checkpoint, "live_sensor_table"), timeout)
    return sensors.current().select("id", "cnt", F.col("latest.timestamp").alias("last_timestamp"),
                                    F.col("latest.temperature").alias("last_temperature"), "max_temperature")


def updating_count(stream: DataFrame, work: str, checkpoint: str, key: str = "id", timeout: float | None = None) -> DataFrame:
    """Readings per key as a table that every micro-batch updates."""
    table = MergedTable(stream.sparkSession, work, f"{key} string, cnt bigint", [key], {"cnt": "sum(cnt)"})

    def batch(df: DataFrame, batch_id: int) -> None:
        table.add(running.count_per_key(df, key), batch_id)

    run_to_end(_start(stream, batch, checkpoint, "updating_count"), timeout)
    return table.current()
