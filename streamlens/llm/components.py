"""Connected components of a graph kept as an edge table.

Alternates two star steps until the edges stop changing.  Each step moves only
minima between nodes, so no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has bigint columns ``a`` and ``b`` without nulls; direction, repeats
    and loops do not matter.  Returns ``node`` and ``root``; a root itself has no row.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(edges.distinct(), "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Each node's larger neighbours move to its smallest neighbour ...
        both = now.union(now.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... then each node's smaller neighbours do.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        now = stored(small.union(own).where("a <> b").distinct(), "edges")
