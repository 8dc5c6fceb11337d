"""Per-sensor temperature model and anomaly scores.

The model is each sensor's mean and standard deviation of temperature over
a history, from mergeable aggregates (no sensor's history is gathered in
one place), with the all-sensor figures as a fallback for sensors with too
little history.  A reading's score is its distance from its sensor's mean
in standard deviations; past ``threshold`` it is an anomaly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.readings import has_temperature

MODEL = "id string, n bigint, mean double, std double"


def fit(history: DataFrame, min_readings: int = 10) -> DataFrame:
    """``id, n, mean, std`` per sensor; sparse or flat sensors get the overall figures."""
    usable = history.where(has_temperature()).select("seq", "id", "temperature").dropDuplicates(["id", "seq"])
    per_id = usable.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("_mean"),
        F.stddev_samp("temperature").alias("_std"))
    overall = usable.agg(F.avg("temperature").alias("_gmean"), F.stddev_samp("temperature").alias("_gstd"))
    enough = (F.col("n") >= min_readings) & (F.col("_std") > 0)
    return per_id.crossJoin(F.broadcast(overall)).select(
        "id", "n",
        F.when(enough, F.col("_mean")).otherwise(F.col("_gmean")).alias("mean"),
        F.when(enough, F.col("_std")).otherwise(F.col("_gstd")).alias("std"))


def score(readings: DataFrame, model: DataFrame, overall: tuple[float, float] | None = None,
          threshold: float = 4.0) -> DataFrame:
    """Score usable readings against the model (works on streams: a stream-static join).

    Sensors missing from the model are scored with ``overall`` (mean, std).
    """
    usable = readings.where(has_temperature())
    joined = usable.join(model.select("id", "mean", "std"), "id", "left")
    mean, std = F.col("mean"), F.col("std")
    if overall is not None:
        mean = F.coalesce(mean, F.lit(overall[0]))
        std = F.coalesce(std, F.lit(overall[1]))
    z = (F.col("temperature") - mean) / std
    return joined.select("seq", "id", "timestamp", "temperature", z.alias("z_score"),
                         F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"))
