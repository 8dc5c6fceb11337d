"""Jobs over landed sensor lines and the sensor topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.parse import READING_FIELDS
from streamlens.functions.text import java_split, utf16_length
from streamlens.operators import files, ingest
from streamlens.session import new_work_dir
from streamlens.sinks.files import write_outputs
from streamlens.sources.tables import sensor_lines, sensor_messages


def ingest_lines(lines: DataFrame, readings: str, quarantine: str) -> None:
    """Parse landed lines into typed readings at ``readings``; bad lines go to ``quarantine`` unchanged."""
    ok = F.col("_p.ok")
    write_outputs(ingest.parse_lines(lines), {
        readings: (ok, ["file_name", "line_no", "_p.id", "_p.timestamp", "_p.temperature"]),
        quarantine: (~ok, ["file_name", "line_no", "value"])})


def _ingested(spark: SparkSession, base: str) -> str:
    work = new_work_dir(spark, "ingest_lines")
    ingest_lines(sensor_lines(spark, base), f"{work}/readings", f"{work}/quarantine")
    return work


def ingest_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Readings that the ingest of landed lines wrote."""
    return spark.read.schema(f"file_name string, line_no bigint, {READING_FIELDS}").parquet(f"{_ingested(spark, base)}/readings")


def rejected_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that the ingest of landed lines put into quarantine."""
    return spark.read.schema("file_name string, line_no bigint, value string").parquet(f"{_ingested(spark, base)}/quarantine")


def landed_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lines, parsed and rejected lines of each landed file, and the earlier file that it repeats."""
    return files.audit_files(sensor_lines(spark, base))


def union_reading_sources(spark: SparkSession, base: str) -> DataFrame:
    return ingest.union_sources(sensor_lines(spark, base), sensor_messages(spark, base))


def filter_id_prefix(spark: SparkSession, base: str, prefix: str = "sensor_1") -> DataFrame:
    return sensor_lines(spark, base).where(F.col("value").startswith(prefix)).select(
        "file_name", "line_no", "value")


def line_lengths(spark: SparkSession, base: str) -> DataFrame:
    return sensor_lines(spark, base).select("file_name", "line_no", utf16_length("value").alias("length"))


def split_line_fields(spark: SparkSession, base: str) -> DataFrame:
    lines = sensor_lines(spark, base)
    return lines.select("file_name", "line_no", F.posexplode(java_split("value", ",")).alias("pos", "field"))
