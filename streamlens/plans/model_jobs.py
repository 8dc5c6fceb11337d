"""Jobs that learn from history or run caller-supplied SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import anomaly
from streamlens.operators.readings import has_temperature, once
from streamlens.session import new_work_dir
from streamlens.sources import tables
from streamlens.sources.replay import landed_stream, replay
from streamlens.streaming.batches import read_batches, run_to_end, write_batch

DEFAULT_SQL = """
SELECT id, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id
"""


def run_sql(df: DataFrame, sql: str, view: str = "readings") -> DataFrame:
    """Register ``df`` (a table or a stream) as ``view`` and run ``sql`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def sql_query_over_readings(spark: SparkSession, base: str, sql: str = DEFAULT_SQL) -> DataFrame:
    return run_sql(once(tables.readings(spark, base)), sql)


SCORES = "seq bigint, id string, timestamp bigint, temperature double, z_score double, is_anomaly boolean"


def temperature_anomaly_model(spark: SparkSession, base: str, history_share: float = 0.8,
                              threshold: float = 4.0) -> DataFrame:
    """Fit per-sensor models on the earliest arrivals, then score the rest as a stream.

    The split is the ``history_share`` quantile of ``seq``; readings after
    it are replayed in arrival order and scored batch by batch.
    """
    readings = tables.readings(spark, base)
    split = readings.agg(F.percentile_approx("seq", history_share, 10_000)).first()[0]
    work = new_work_dir(spark, "anomaly_model")
    model_path, out = os.path.join(work, "model"), os.path.join(work, "scores")
    anomaly.fit(readings.where(F.col("seq") <= split)).write.parquet(model_path)
    model = spark.read.parquet(model_path)
    overall = readings.where((F.col("seq") <= split) & has_temperature()).agg(
        F.avg("temperature"), F.stddev_samp("temperature")).first()
    landing = os.path.join(work, "landing")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(anomaly.score(df.dropDuplicates(["seq"]), model, tuple(overall), threshold), out, batch_id)

    replay(readings.where(F.col("seq") > split), landing, "seq", 1, lambda: run_to_end(
        landed_stream(spark, landing, tables.READINGS).writeStream.foreachBatch(batch)
        .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).queryName("anomaly_scores").start()))
    return read_batches(spark, out, SCORES)
