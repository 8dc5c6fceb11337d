"""Parsing landed lines and topic records into typed readings, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.parse import decode_utf8, parse_reading


def parse_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Adds ``_p``, the parse result struct, to each line."""
    return lines.withColumn("_p", parse_reading(F.col(text)))


def parsed_readings(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines that parse, as ``keep`` columns plus id, timestamp, temperature."""
    return parse_lines(lines).where("_p.ok").select(
        *keep, "_p.id", "_p.timestamp", "_p.temperature")


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "value")) -> DataFrame:
    """Lines that do not parse, unchanged."""
    return parse_lines(lines).where(~F.col("_p.ok")).select(*keep)


def topic_records(messages: DataFrame, topic: str = "sensor") -> DataFrame:
    """Records of exactly ``topic``, with ``text`` (null if undecodable) and parse result."""
    src = messages.where(F.col("topic") == topic)
    return src.withColumn("text", decode_utf8(F.col("value"))).withColumn("_p", parse_reading(F.col("text")))


def topic_readings(messages: DataFrame, topic: str = "sensor") -> DataFrame:
    return topic_records(messages, topic).where("_p.ok").select(
        "partition", "offset", "_p.id", "_p.timestamp", "_p.temperature")


def rejected_records(messages: DataFrame, topic: str = "sensor") -> DataFrame:
    return topic_records(messages, topic).where(~F.col("_p.ok")).select("partition", "offset", "value")


def union_sources(lines: DataFrame, messages: DataFrame, topic: str = "sensor") -> DataFrame:
    """Bag union of readings parsed from landed files and from the topic."""
    files = parsed_readings(lines, keep=()).select(F.lit("file").alias("origin"), "id", "timestamp",
                                                   "temperature")
    records = topic_readings(messages, topic).select(F.lit("topic").alias("origin"), "id", "timestamp",
                                                     "temperature")
    return files.unionByName(records)
