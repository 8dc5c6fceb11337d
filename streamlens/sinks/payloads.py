"""Payload transforms: what each sink receives, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import java_double_text, java_long_text
from streamlens.operators.readings import has_temperature


def latest_per_key(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Per key, the value of its usable reading with the largest seq (map-side reduced)."""
    src = readings.where(has_temperature(value))
    return src.groupBy(key).agg(F.max_by(value, "seq").alias(value), F.max("seq").alias("seq"))


def hash_entries(latest: DataFrame, hash_name: str = "sensor_temp") -> DataFrame:
    """Key-value hash entries ``(hash, field, value, seq)``, values as Java text."""
    return latest.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"),
                         java_double_text("temperature").alias("value"), "seq")


def search_documents(readings: DataFrame, index: str = "sensor") -> DataFrame:
    """One document per reading with string fields id, temp and ts; ``seq`` is the document id."""
    src = readings.where(F.col("temperature").isNotNull() & F.col("timestamp").isNotNull())
    return src.select("seq", F.lit(index).alias("index"), "id",
                      java_double_text("temperature").alias("temp"), java_long_text("timestamp").alias("ts"))


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Bulk-index request lines: an action line and a source line per document."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"),
                                         F.col("seq").cast("string").alias("_id")).alias("index")))
    source = F.to_json(F.struct("id", "temp", "ts"))
    return documents.select("seq", F.concat(action, F.lit("\n"), source).alias("value"))


def upserted_table(current: DataFrame, latest: DataFrame) -> DataFrame:
    """The target table after updating or inserting each key's latest value."""
    new = latest.select("id", F.col("temperature").alias("_new"), F.lit(True).alias("_has"))
    merged = current.join(new, "id", "full_outer")
    return merged.select("id", F.when(F.col("_has"), F.col("_new")).otherwise(F.col("temp")).alias("temp"))


def labelled_text(df: DataFrame, label: str, text: str) -> DataFrame:
    """``label> text`` lines, as printed with a label."""
    return df.select(F.concat(F.lit(label + "> "), F.col(text)).alias("value"))


def csv_line(id_col: str, value_col: str) -> F.Column:
    return F.concat(F.col(id_col), F.lit(","), java_double_text(value_col))
