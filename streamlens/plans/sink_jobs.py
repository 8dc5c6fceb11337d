"""Jobs that deliver results: CSV files, key-value hashes, search
documents, JDBC upserts.  Each returns what the target holds afterwards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import ingest
from streamlens.operators.readings import once
from streamlens.session import new_work_dir
from streamlens.sinks import payloads
from streamlens.sources.tables import readings, sensor_lines, sensor_temp

CSV_TARGET = "id string, temp double"


def export_csv(lines: DataFrame, out: str, sensor: str = "sensor_1") -> None:
    """File-to-file table job: typed lines of one sensor written as ``id,temp`` CSV."""
    lines.createOrReplaceTempView("sensor_input")
    parsed = ingest.parsed_readings(lines.sparkSession.table("sensor_input"), keep=())
    parsed.createOrReplaceTempView("input_readings")
    selected = lines.sparkSession.sql(
        "SELECT id, temperature AS temp FROM input_readings WHERE id = :sensor", args={"sensor": sensor})
    selected.write.mode("errorifexists").csv(out)


def csv_table_export(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    out = os.path.join(new_work_dir(spark, "csv_export"), "out")
    export_csv(sensor_lines(spark, base), out, sensor)
    written = spark.read.text(out)
    fields = F.split("value", ",", 2)
    return written.select(F.get(fields, 0).alias("id"), F.get(fields, 1).cast("double").alias("temp"),
                          F.col("value").alias("line"))


def latest_temp_keyvalue(spark: SparkSession, base: str) -> DataFrame:
    return payloads.hash_entries(payloads.latest_per_key(readings(spark, base))).drop("seq")


def reading_search_documents(spark: SparkSession, base: str) -> DataFrame:
    return payloads.search_documents(once(readings(spark, base)))


def upsert_latest_temp(spark: SparkSession, base: str) -> DataFrame:
    return payloads.upserted_table(sensor_temp(spark, base), payloads.latest_per_key(readings(spark, base)))
