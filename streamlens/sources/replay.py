"""Replay a stored table as a stream, in arrival order.

Spark writes the table into a landing folder, one range of arrivals after the other, and
Spark's own file stream takes the files in.  A stream job is run after each range and goes
on from its saved progress, so a replay also tries restarts and different micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_stream(spark: SparkSession, folder: str, schema: str, **options: str) -> DataFrame:
    """The Parquet files that land in ``folder`` as a stream, each file once.

    ``options`` go to Spark's file source; ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``
    limit the size of a micro-batch.
    """
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(table: DataFrame, folder: str, order: str, parts: int, run: Callable[[], None]) -> None:
    """Land ``table`` in ``folder`` in ``parts`` ranges of the column ``order``, and call ``run`` after each.

    Ranges hold about equal numbers of rows.  Rows equal in ``order``, such as copies of a
    reading, land together.  There are fewer ranges if ``order`` has too few values.
    """
    shares = [i / parts for i in range(1, parts)]
    edges = table.agg(F.percentile_approx(order, shares, 10_000)).first()[0] if shares else []
    low = None
    for high in [*sorted(set(edges or [])), None]:
        part = table if low is None else table.where(F.col(order) > F.lit(low))
        part = part if high is None else part.where(F.col(order) <= F.lit(high))
        if high is None and low is not None and part.isEmpty():
            return
        part.write.mode("append").parquet(folder)
        run()
        low = high
