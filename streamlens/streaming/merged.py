"""Tables with one current row per key that a stream keeps up to date.

A micro-batch only writes what it adds: one partial row for each key that it touches.
The current row is the merge of a key's partial rows.  Every so many batches the merge of
all earlier ones is written as a snapshot, so reading never goes far back.  Changes are
named by their batch and replaced if the batch runs again, which makes updates repeatable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.streaming.batches import BATCH_COLUMN, read_existing, write_batch


def named(columns: dict[str, str]) -> list[Column]:
    """SQL expressions as columns with the given names."""
    return [F.expr(sql).alias(name) for name, sql in columns.items()]


class MergedTable:
    """A table below ``root``: ``schema`` of its partial rows, ``keys``, and the SQL that merges other columns.

    The table belongs to one stream checkpoint, which counts the batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], merge: dict[str, str],
                 snapshot_every: int = 20):
        self.spark, self.schema, self.keys, self.merge, self.every = spark, schema, keys, merge, snapshot_every
        self.changes, self.snapshots = os.path.join(root, "changes"), os.path.join(root, "snapshots")

    def _read(self, path: str) -> DataFrame:
        """The partial rows below ``path`` with their batch, which Spark uses to skip folders."""
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        found = read_existing(self.spark, path, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def before(self, batch_id: int) -> DataFrame:
        """The rows as they were before a batch, also if that batch ran already."""
        snapshots = self._read(self.snapshots).where(F.col(BATCH_COLUMN) < batch_id)
        start = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
        changes = self._read(self.changes).where(F.col(BATCH_COLUMN) < batch_id)
        if start is not None:
            changes = changes.where(F.col(BATCH_COLUMN) >= start).union(snapshots.where(F.col(BATCH_COLUMN) == start))
        return self.merged(changes)

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*named(self.merge))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of a batch into the table."""
        if batch_id and batch_id % self.every == 0:
            write_batch(self.before(batch_id), self.snapshots, batch_id)
        write_batch(self.merged(rows), self.changes, batch_id)

    def current(self) -> DataFrame:
        return self.before(2 ** 62)
