"""Declared schemas and readers for the stored input tables.

Schemas are always declared, never inferred: a job reads the columns it
needs and Spark prunes the rest at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS = "seq bigint, id string, timestamp bigint, temperature double, arrived_at timestamp"
SENSOR_LINES = "file_name string, line_no bigint, value string, landed_at timestamp"
SENSOR_MESSAGES = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
TEXT_LINES = "line_id bigint, file_name string, line_no bigint, value string"
SENSOR_TEMP = "id string, temp double"

SCHEMAS = {
    "readings": READINGS,
    "furnace_readings": READINGS,
    "sensor_lines": SENSOR_LINES,
    "sensor_messages": SENSOR_MESSAGES,
    "text_lines": TEXT_LINES,
    "sensor_temp": SENSOR_TEMP,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base`` (a folder or a single file)."""
    single = os.path.join(base, f"{name}.parquet")
    return single


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


def sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_lines")


def sensor_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_messages")


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def sensor_temp(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_temp")
