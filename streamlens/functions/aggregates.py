"""A user-defined average with an explicit (sum, count) accumulator.

Python grouped aggregates in Spark have no merge step, so the aggregate is
registered as two functions: ``average_partial`` folds values into a
``[sum, count]`` accumulator and ``average_merge`` merges accumulators and
returns the mean.  Keys with many values are cut into slices for the partial
step, so no Python worker receives all values of a hot key.  Other keys stay
whole, as every group that goes to Python takes time of its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Slices have about this many values.
SLICE_ROWS = 100_000


@pandas_udf("array<double>")
def average_partial(values: pd.Series) -> list:
    """Accumulate: ``[sum, count]`` of the non-null values."""
    v = values.dropna()
    return [float(v.sum()), float(len(v))]


@pandas_udf("double")
def average_merge(accumulators: pd.Series) -> float:
    """Merge ``[sum, count]`` accumulators and return sum / count (null if empty)."""
    total = sum(float(a[0]) for a in accumulators)
    count = sum(float(a[1]) for a in accumulators)
    return total / count if count else None


def register_average(spark: SparkSession) -> None:
    from streamlens.session import ship_package
    ship_package(spark)
    spark.udf.register("average_partial", average_partial)
    spark.udf.register("average_merge", average_merge)


def with_slices(df: DataFrame, key: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``_slice``: 0, or for keys with more than ``rows`` rows one of several numbers, dealt by ``seq``."""
    large = df.groupBy(F.col(key).alias("_large")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows)
    slices = F.ceil(F.col("_rows") / rows)
    return df.join(F.broadcast(large), F.col(key).eqNullSafe(F.col("_large")), "left") \
             .withColumn("_slice", F.coalesce(F.pmod(F.hash("seq"), slices), F.lit(0))).drop("_large", "_rows")


def average_by_key(spark: SparkSession, df: DataFrame, key: str = "id", value: str = "temperature",
                   use_sql: bool = True) -> DataFrame:
    """Mean of ``value`` per ``key`` through the registered aggregate."""
    register_average(spark)
    sliced = with_slices(df, key).select(key, value, "_slice")
    if use_sql:
        return spark.sql(f"""
            SELECT {key}, average_merge(acc) AS avg_temp
            FROM (SELECT {key}, average_partial({value}) AS acc FROM {{sliced}} GROUP BY {key}, _slice)
            GROUP BY {key}
        """, sliced=sliced)
    partial = sliced.groupBy(key, "_slice").agg(average_partial(F.col(value)).alias("acc"))
    return partial.groupBy(key).agg(average_merge(F.col("acc")).alias("avg_temp"))
