"""Exact search for the rows with the highest inner product with each query.

A score is a sum over segments of the dimensions, and each segment has a score list
of its own.  Three phases find the best sums, with one threshold for all lists:

1. Tasks report the best rows of their part of every list, with each list's lowest score.
   The k-th best sum among the reported rows is a safe cutoff.
2. The cutoff goes back to the tasks.  A row can only reach it if at least one of its
   segments does better than the lowest score by an equal share of the rest.
3. Only these rows have their remaining segments added up.

Queries are taken in blocks, each against all rows, so what is sent to the tasks stays
the same size however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.components import stored

#: Queries that meet the rows together.
BLOCK = 8192
#: Scores that a task holds for each segment at a time.
HELD = 4_000_000

FOUND = "query_id bigint, rank int, vec_id bigint, score bigint"


def is_usable(vector: str) -> Column:
    """True for a vector that is there and has finite entries only."""
    size = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < size)), F.lit(False))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """List entries as rows of doubles; short lists get zeros, entries beyond ``width`` go."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = flat[inside]
    return out


class Queries:
    """One block of queries, sorted by id, and the products of rows with them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, scale: int, segments: int):
        order = np.argsort(ids)
        self.ids, self.vectors, self.scale = ids[order], np.floor(vectors[order] * scale), scale
        edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
        self.segments = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
        self.norm = np.sqrt((self.vectors ** 2).sum(axis=1).max(initial=0))

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], tuple]]:
        """Row ids, the query-by-row scores of each segment, and the places where a query meets itself."""
        step = max(1, HELD // len(self.ids))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part.column(0).to_numpy()
                rows = np.floor(matrix(part.column(1), self.vectors.shape[1]) * self.scale)
                place = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
                own = np.flatnonzero(self.ids[place] == ids)
                # All sums are whole numbers below this bound: the smallest type that holds them is exact.
                bound = self.norm * np.sqrt((rows ** 2).sum(axis=1).max(initial=0))
                kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
                left, right = self.vectors.astype(kind), rows.T.astype(kind)
                yield ids, [left[:, a:b] @ right[a:b] for a, b in self.segments], (place[own], own)


def best_listed(scores: np.ndarray, sums: np.ndarray, k: int) -> np.ndarray:
    """Sums of the k columns with the highest score in each row of ``scores``."""
    if scores.shape[1] <= k:
        return sums
    return np.take_along_axis(sums, np.argpartition(scores, -k, axis=1)[:, -k:], axis=1)


def report_lists(queries: Queries, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First phase: for each query and segment, the lowest score and the k highest sums among listed rows."""
    n, segments = len(queries.ids), len(queries.segments)
    low, best = np.full((segments, n), np.inf), [np.full((n, 0), -np.inf)] * segments
    for _, parts, own in queries.scores(batches):
        sums = sum(part.astype(np.float64) for part in parts)
        sums[own] = -np.inf
        for j, part in enumerate(parts):
            low[j] = np.minimum(low[j], part.min(axis=1))
            part[own] = low[j, own[0]]
            both = np.concatenate([best[j], best_listed(part, sums, k)], axis=1)
            best[j] = best_listed(both, both, k)
    for j in range(segments if best[0].shape[1] else 0):
        sums = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * best[j].shape[1], best[j].ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, j, np.int32)), pa.array(low[j]), sums],
            ["query", "segment", "low", "sums"])


def cutoffs(lists: DataFrame, n: int, segments: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's safe cutoff, and each segment's lowest score for it."""
    order = Window.partitionBy("query", "segment").orderBy(F.desc("sum"))
    placed = lists.select("query", "segment", "low", F.explode("sums").alias("sum")).withColumn("place", F.row_number().over(order))
    found = placed.groupBy("query", "segment").agg(
        F.min("low").alias("low"), F.max(F.when(F.col("place") == k, F.col("sum"))).alias("sum")).toArrow()
    cutoff, low = np.full(n, -np.inf), np.zeros((segments, n))
    query, segment, lowest, kth_sum = (found.column(i).to_numpy() for i in range(4))
    low[segment, query] = lowest
    np.maximum.at(cutoff, query, np.where(np.isnan(kth_sum), -np.inf, kth_sum))
    return cutoff, low


def first_of_each(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k entries of each query with the highest score, smaller ids first among equals."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    start = np.searchsorted(query, query)
    keep = np.arange(len(query)) - start < k
    return query[keep], score[keep], ids[keep]


def resolve(queries: Queries, cutoff: np.ndarray, low: np.ndarray, k: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Second and third phase: add up the rows that reach the threshold in a segment."""
    share = np.floor((cutoff - low.sum(axis=0)) / len(low))
    held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for ids, parts, own in queries.scores(batches):
        reached = np.zeros(parts[0].shape, bool)
        for part, lowest in zip(parts, low):
            reached |= part >= (lowest + share)[:, None]
        reached[own] = False
        query, row = np.nonzero(reached)
        score = sum(part[query, row].astype(np.int64) for part in parts)
        good = score >= cutoff[query]
        held = tuple(np.concatenate(x) for x in zip(held, (query[good], score[good], ids[row[good]])))
        if len(held[0]) > 2 * k * len(queries.ids):
            held = first_of_each(*held, k)
    query, score, ids = first_of_each(*held, k)
    yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query]), pa.array(ids), pa.array(score)],
                                     ["query_id", "vec_id", "score"])


def highest_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id",
                     vector: str = "embedding", segments: int = 2) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Entries count as ``floor(scale * x)``, so scores are exact whole numbers; they must
    fit a bigint.  Of equal scores the smaller id comes first.  A query is never its own
    result.  Rows without an id, and vectors that are null or hold null or non-finite
    entries, take no part.  A short vector counts as padded with zeros.  Repeated rows
    are candidates each; of queries with the same id one is used.  Other columns are not read.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull() & is_usable(vector)).select(F.col(key).cast("bigint").alias("id"),
                                                                           F.col(vector).alias("vector"))

    spark, rows, asked = rows.sparkSession, usable(rows), usable(queries).dropDuplicates(["id"])
    blocks = -(-asked.count() // BLOCK)
    if blocks > 1:
        asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).sort("block"), "queries")
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for block in range(blocks):
        table = (asked.where(F.col("block") == block) if blocks > 1 else asked).select("id", "vector").toArrow()
        if not table.num_rows:
            continue
        own = Queries(table.column("id").to_numpy(), matrix(table.column("vector").combine_chunks()), scale, segments)
        sent = spark.sparkContext.broadcast(own)  # at most about BLOCK vectors
        lists = rows.mapInArrow(lambda batches, sent=sent: report_lists(sent.value, k, batches),
                                "query int, segment int, low double, sums array<double>")
        limits = cutoffs(lists, len(own.ids), len(own.segments), k)
        best = rows.mapInArrow(lambda batches, sent=sent, limits=limits: resolve(sent.value, *limits, k, batches), found.schema)
        found = found.union(stored(best, "products") if blocks > 1 else best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score")
