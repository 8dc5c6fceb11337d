"""Physical placement: random rebalance, key co-location, per-task work."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions; the bag of rows is unchanged."""
    return df.repartition(n)


def colocate_by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Hash-partition by ``key`` into ``n`` partitions and expose the partition.

    Rows are streamed through the shuffle, never gathered, so a hot key only
    makes its partition larger.
    """
    return df.repartition(n, key).withColumn("partition", F.spark_partition_id())


def map_with_task_resources(df: DataFrame, fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame],
                            schema: str, setup: Callable[[int], Any] | None = None,
                            teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Map Arrow batches with a resource opened once per task.

    ``setup(task_index)`` runs before the task's first batch and
    ``teardown(resource)`` after its last one, also when the task fails.
    ``fn(batch, resource, task_index)`` returns the output batch.
    """
    from streamlens.session import ship_package
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource, task)
        finally:
            if teardown:
                teardown(resource)
    return df.mapInPandas(run, schema)


def tag_task_index(df: DataFrame, setup: Callable[[int], Any] | None = None,
                   teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Tag each row (``seq, id``) with the index of the task that handled it."""
    def tag(batch: pd.DataFrame, resource: Any, task: int) -> pd.DataFrame:
        return batch.assign(task=task).astype({"task": "int32"})
    return map_with_task_resources(df.select("seq", "id"), tag, "seq long, id string, task int",
                                   setup, teardown)
