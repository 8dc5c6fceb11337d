"""Micro-batch building blocks: idempotent batch outputs, batch state, runs.

A ``foreachBatch`` function may run again for the same batch id after a
failure.  Every output written here goes to a folder named for the batch id
and is overwritten on a re-run, so the union of batch folders is the same
however often a batch ran.  State carried between batches is stored the same
way, one folder per batch, and read back from the previous batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows; a re-run replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch outputs below ``root`` as one table (without the batch column)."""
    empty = spark.createDataFrame([], schema)
    found = read_existing(spark, root, schema)
    return empty if found is None else found.select(*empty.columns)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, however long it takes unless a limit is given.

    Raises the query's error if it failed.
    """
    finished = query.awaitTermination(timeout_seconds)
    if timeout_seconds is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception():
        raise query.exception()
    return query
