"""Jobs over the readings table: projections, routing, running values,
windows, watermarks, alerts, registered functions and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.registered import java_string_hash, register_functions
from streamlens.functions.text import java_split, utf16_length
from streamlens.operators import alerts, boards, lateness, partitioning, readings as rd, rises, running, summaries, watermark, windows
from streamlens.session import new_work_dir
from streamlens.sinks.files import write_outputs
from streamlens.sources.tables import read_table, readings, sensor_temp


def _once(spark: SparkSession, base: str) -> DataFrame:
    return rd.once(readings(spark, base))


# Projections and routing -------------------------------------------------

def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    return _once(spark, base)


def rename_reading_fields(spark: SparkSession, base: str) -> DataFrame:
    return _once(spark, base).select("seq", "id", F.col("timestamp").alias("ts"),
                                     F.col("temperature").alias("temp"))


def event_time_column(spark: SparkSession, base: str) -> DataFrame:
    return _once(spark, base).select("seq", "id", rd.event_time("timestamp").alias("ts"))


def processing_time_column(spark: SparkSession, base: str) -> DataFrame:
    return _once(spark, base).select("seq", "id", F.current_timestamp().alias("pt"))


def select_sensor_readings(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    """Through a named view by SQL; the column form is ``select_sensor_readings_columns``."""
    _once(spark, base).createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, id, temperature FROM readings WHERE id = :sensor",
                     args={"sensor": sensor})


def select_sensor_readings_columns(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    return _once(spark, base).where(F.col("id") == sensor).select("seq", "id", "temperature")


def route_high_low(spark: SparkSession, base: str, wanted: tuple[str, ...] = ("high", "low")) -> DataFrame:
    return rd.route(_once(spark, base), wanted).select("seq", "id", "timestamp", "temperature", "tag")


def split_high_low(df: DataFrame, main: str, side: str) -> None:
    """Write high readings to ``main`` and all others to ``side``, as labelled lines."""
    high = F.col("output") == rd.HIGH
    columns = ["seq", "output", "line"]
    write_outputs(rd.labelled_lines(df), {main: (high, columns), side: (~high, columns)})


def side_output_low_temp(spark: SparkSession, base: str) -> DataFrame:
    """What the main and the side output hold after the split."""
    work = new_work_dir(spark, "high_low")
    split_high_low(_once(spark, base), f"{work}/main", f"{work}/lowTemp")
    return spark.read.schema("seq bigint, output string, line string").parquet(f"{work}/main", f"{work}/lowTemp")


def temperature_warnings(spark: SparkSession, base: str) -> DataFrame:
    return rd.warnings(_once(spark, base))


def render_reading_text(spark: SparkSession, base: str) -> DataFrame:
    return rd.render(_once(spark, base))


def rebalance_readings(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    return partitioning.rebalance(readings(spark, base), n)


def colocate_readings_by_key(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    return partitioning.colocate_by_key(readings(spark, base), n)


def rich_map_task_index(spark: SparkSession, base: str) -> DataFrame:
    return partitioning.tag_task_index(_once(spark, base))


# Registered functions ------------------------------------------------------

def id_hash_scalar(spark: SparkSession, base: str, factor: int = 23) -> DataFrame:
    register_functions(spark)
    return _once(spark, base).select("seq", "id", "timestamp",
                                     java_string_hash("id", factor).alias("hash_code"))


def id_hash_scalar_sql(spark: SparkSession, base: str, factor: int = 23) -> DataFrame:
    register_functions(spark)
    _once(spark, base).createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, id, timestamp, java_string_hash(id, :factor) AS hash_code FROM readings",
                     args={"factor": factor})


def lateral_split_ids(spark: SparkSession, base: str, separator: str = "_") -> DataFrame:
    """Through the registered table function, joined laterally in SQL."""
    register_functions(spark)
    _once(spark, base).createOrReplaceTempView("readings")
    return spark.sql(
        "SELECT r.seq, r.id, r.timestamp, p.pos, p.word, p.length "
        "FROM readings r, LATERAL split_pieces(r.id, :sep) p", args={"sep": separator})


def lateral_split_ids_columns(spark: SparkSession, base: str, separator: str = "_") -> DataFrame:
    once = _once(spark, base)
    pieces = once.select("seq", "id", "timestamp", F.posexplode(java_split("id", separator)).alias("pos", "word"))
    return pieces.select("seq", "id", "timestamp", F.col("pos").cast("int").alias("pos"), "word",
                         utf16_length("word").alias("length"))


def avg_temperature_udaf(spark: SparkSession, base: str) -> DataFrame:
    from streamlens.functions.aggregates import average_by_key
    return average_by_key(spark, _once(spark, base).where(rd.has_temperature()))


# Running values --------------------------------------------------------------

def readings_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    return running.count_per_key(readings(spark, base))


def readings_per_sensor_sql(spark: SparkSession, base: str) -> DataFrame:
    _once(spark, base).createOrReplaceTempView("readings")
    return spark.sql("SELECT id, count(id) AS cnt FROM readings GROUP BY id")


def keyed_running_count(spark: SparkSession, base: str) -> DataFrame:
    return running.keyed_running_count(readings(spark, base))


def global_running_count(spark: SparkSession, base: str) -> DataFrame:
    return running.global_running_count(readings(spark, base))


def rolling_max_reading(spark: SparkSession, base: str) -> DataFrame:
    return running.rolling_max_reading(readings(spark, base))


def rolling_max_latest_time(spark: SparkSession, base: str) -> DataFrame:
    return running.rolling_max_latest_time(readings(spark, base))


def keyed_history_and_max(spark: SparkSession, base: str) -> DataFrame:
    return running.keyed_history_and_max(readings(spark, base))


def retract_changelog_counts(spark: SparkSession, base: str) -> DataFrame:
    return running.retract_changelog_counts(readings(spark, base))


# Windows and watermarks ----------------------------------------------------

def tumbling_window_max(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_max(readings(spark, base), 15)


def tumbling_window_min(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_min(readings(spark, base), 15)


def tumbling_count_avg(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_count_avg(readings(spark, base), 10)


def tumbling_count_avg_sql(spark: SparkSession, base: str) -> DataFrame:
    """The same windows through SQL's ``window`` grouping."""
    _once(spark, base).createOrReplaceTempView("readings")
    return spark.sql("""
        SELECT id, window(timestamp_seconds(timestamp), '10 seconds').end AS window_end,
               count(*) AS cnt, avg(temperature) AS avg_temp
        FROM readings
        WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL
        GROUP BY id, window(timestamp_seconds(timestamp), '10 seconds')
    """)


def hourly_sensor_stats(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_stats(readings(spark, base), 3600)


def processing_time_tumbling_min(spark: SparkSession, base: str) -> DataFrame:
    return windows.processing_time_tumbling_min(readings(spark, base))


def session_window_min(spark: SparkSession, base: str) -> DataFrame:
    return windows.processing_time_sessions(readings(spark, base), 60)


def session_window_event_time(spark: SparkSession, base: str) -> DataFrame:
    return windows.event_time_sessions(readings(spark, base), 60)


def count_window_min(spark: SparkSession, base: str) -> DataFrame:
    return windows.count_window_min(readings(spark, base), 10, 2)


def over_rows_count_avg(spark: SparkSession, base: str) -> DataFrame:
    return windows.over_rows_count_avg(readings(spark, base), 2)


def over_rows_count_avg_sql(spark: SparkSession, base: str) -> DataFrame:
    _once(spark, base).createOrReplaceTempView("readings")
    return spark.sql("""
        SELECT seq, id, timestamp, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
        FROM readings
        WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
    """)


def event_time_watermark(spark: SparkSession, base: str) -> DataFrame:
    return watermark.watermarks(readings(spark, base), 1)


def watermark_delay_report(spark: SparkSession, base: str) -> DataFrame:
    """Readings and windows that 15-second windows would lose at different watermark delays."""
    return lateness.delay_report(readings(spark, base))


def late_readings_dropped(spark: SparkSession, base: str) -> DataFrame:
    return watermark.late_readings(readings(spark, base), 15, 1)


# Alerts ----------------------------------------------------------------------

def temperature_jump_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.jump_alerts(readings(spark, base), 10.0)


def rising_temperature_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.rising_alerts_processing_time(readings(spark, base), 10)


def rising_alerts_event_time(spark: SparkSession, base: str) -> DataFrame:
    return alerts.rising_alerts_event_time(readings(spark, base), 10)


def heating_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each furnace's heating runs, with the lasting-rise warnings raised in them."""
    return rises.heating_runs(read_table(spark, base, "furnace_readings"))


def keyed_timer_ticks(spark: SparkSession, base: str) -> DataFrame:
    return alerts.timer_ticks(readings(spark, base), 5)


# Reports ---------------------------------------------------------------------

def hottest_sensors_sliding(spark: SparkSession, base: str) -> DataFrame:
    return boards.hottest_sensors(readings(spark, base))


def sensor_store_audit(spark: SparkSession, base: str) -> DataFrame:
    return boards.audit_store(readings(spark, base), sensor_temp(spark, base))


# Summaries -------------------------------------------------------------------

def approx_distinct_sensors_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return summaries.distinct_sensors_per_hour(readings(spark, base))


def approx_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return summaries.temperature_quantiles(readings(spark, base))


def sensor_temperature_trend(spark: SparkSession, base: str) -> DataFrame:
    return summaries.temperature_trend(readings(spark, base))
