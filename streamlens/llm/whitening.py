"""Whitening of embeddings: directions of largest variance, each scaled to variance one.

Tasks reduce their centred rows to triangular factors by QR, and factors are reduced
together until a small one is left.  Its singular values and vectors are the standard
deviations and directions of all rows.  No covariance matrix is squared together, so
small variances keep their accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.bidiagonal import right_singular
from streamlens.llm.components import stored

#: Rows that a task reduces at a time.
ROWS = 4096


def blocks(batches: Iterator[pa.RecordBatch], width: int, column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches of limited length, with their vectors as a matrix of whole numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, width)


def sums(fit: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of vectors, and the exact sum of each of their entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for _, x in blocks(batches, width):
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array([*total.tolist(), n])], ["place", "total"])

    rows = fit.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = dict(rows)
    return found.get(width, 0), np.array([found.get(i, 0) for i in range(width)], np.int64)


def triangular(fit: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows."""
    width = len(total)

    def reduced(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for part in parts:
            r = np.linalg.qr(np.concatenate([r, part]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["factor"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced((n * x - total) / n for _, x in blocks(batches, width))

    def of_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(f.as_py()).reshape(-1, width) for batch in batches for f in batch.column(0))

    # Factors meet in a few tasks first, so that only the square root of their number goes on.
    few = math.isqrt(int(fit.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    factors = fit.mapInArrow(of_rows, "factor binary").repartition(few).mapInArrow(of_factors, "factor binary").collect()
    r = np.zeros((width, width))
    for row in factors:
        r = np.linalg.qr(np.concatenate([r, np.frombuffer(row.factor).reshape(-1, width)]), mode="r")
    return r


def identity_error(fit: DataFrame, n: int, total: np.ndarray, directions: np.ndarray) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    width, k = directions.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k + 1, k))
        for _, x in blocks(batches, width):
            w = (n * x - total) / n @ directions
            found += np.concatenate([w.T @ w, w.sum(axis=0, keepdims=True)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["place", "total"])

    rows = fit.mapInArrow(products, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect()
    found = np.zeros((k + 1) * k)
    for place, value in rows:
        found[place] = value / n
    squares, means = found[:-k].reshape(k, k), found[-k:]
    return float(np.abs(squares - np.outer(means, means) - np.eye(k)).max())


def whiten(rows: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """Each row's place along the ``components`` directions of largest variance.

    ``vector`` holds whole numbers (array<bigint>) without nulls.  Every distinct vector
    counts once for the directions, however often it occurs; every row gets a result,
    one row for each component that has any variance: ``component`` from 1,
    ``n`` distinct vectors, ``deviation`` (the exact squared distance from the mean times
    n squared; null beyond a bigint), ``whitened``, ``explained`` share of the variance,
    and ``identity_error`` of the whole result.  Rows with a null vector are left out, and
    short vectors count as padded with zeros.  Other columns are not read.
    """
    rows = rows.where(F.col(vector).isNotNull()).select(key, F.col(vector).alias("vector"))
    least, width = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != width:
        missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", missing))
    schema = (f"{key} {rows.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    fit = stored(rows.select("vector").distinct(), "vectors") if width else None
    n, total = sums(fit, width) if fit else (0, np.zeros(0, np.int64))
    squares, found, whole = right_singular(triangular(fit, n, total), components) if n > 1 else (np.zeros(0), None, 0)
    k = len(squares)
    if not k:
        return rows.sparkSession.createDataFrame([], schema)
    directions = found / np.sqrt(squares / n)
    explained, error = squares / whole, identity_error(fit, n, total, directions)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches, width, 1):
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            m = len(x)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)), pa.array(np.repeat((apart ** 2).sum(axis=1), k), mask=np.repeat(~fits, k)),
                pa.array((apart / n @ directions).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
