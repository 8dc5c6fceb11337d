"""Stateless operators on readings: copies, projections, routing, rendering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import render_reading

HIGH, LOW = "high", "low"


def once(df: DataFrame, unique: str = "seq") -> DataFrame:
    """Keep one row per ``unique`` value; rows equal in it are exact copies.

    Grouping by the id too changes no result, and lets Spark aggregate by hash
    and push filters on the id down to the scan.
    """
    return df.dropDuplicates([unique, *({"id"} & set(df.columns) - {unique})])


def has_temperature(col: str = "temperature") -> Column:
    """True for a usable temperature: neither null nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def is_high(col: str = "temperature", threshold: float = 30.0) -> Column:
    """Strictly above the threshold; null and NaN are never high."""
    return F.coalesce(has_temperature(col) & (F.col(col) > F.lit(threshold)), F.lit(False))


def tag_high_low(col: str = "temperature", threshold: float = 30.0) -> Column:
    return F.when(is_high(col, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def route(df: DataFrame, wanted: Iterable[str] = (HIGH, LOW), threshold: float = 30.0) -> DataFrame:
    """Tag each reading high or low and keep the wanted tags."""
    tagged = df.withColumn("tag", tag_high_low("temperature", threshold))
    wanted = list(wanted)
    if set(wanted) >= {HIGH, LOW}:
        return tagged
    return tagged.where(F.col("tag").isin(wanted))


def labelled_lines(df: DataFrame, threshold: float = 30.0,
                   main_label: str = HIGH, side_label: str = LOW) -> DataFrame:
    """Main output (above the threshold) and side output as ``label> text`` lines."""
    out = F.when(is_high("temperature", threshold), F.lit(main_label)).otherwise(F.lit(side_label))
    text = render_reading("id", "timestamp", "temperature")
    return df.select("seq", out.alias("output"), F.concat(out, F.lit("> "), text).alias("line"))


def warnings(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Merge two differently shaped streams: high readings keep their temperature."""
    high = is_high("temperature", threshold)
    return df.select("seq", "id", F.when(high, F.col("temperature")).alias("temperature"),
                     F.when(high, "high temp warning").otherwise("temp normal").alias("status"))


def event_time(seconds: str = "timestamp") -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(F.col(seconds))


def render(df: DataFrame) -> DataFrame:
    return df.select("seq", render_reading("id", "timestamp", "temperature").alias("text"))
