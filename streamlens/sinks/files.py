"""Writers of Parquet tables: several outputs of one job, and replaced rows of a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from streamlens.session import stored


def write_outputs(df: DataFrame, outputs: dict[str, tuple[Column, list[str]]]) -> None:
    """Write the rows that meet each location's condition there, with the columns named for it."""
    for path, (condition, columns) in outputs.items():
        df.where(condition).select(*columns).write.parquet(path)


def replace_rows(path: str, rows: DataFrame, keys: list[str], partition: str) -> None:
    """Put ``rows`` into the Parquet table at ``path`` in place of those with the same ``keys``.

    The table is partitioned by ``partition``.  Only partitions that get rows are written
    anew, and all other rows in them stay.  Doing it again changes nothing.
    """
    spark = rows.sparkSession
    rows = stored(rows, "replacements")
    old = spark.read.schema(rows.schema).parquet(path)
    kept = old.join(rows.select(partition).distinct(), partition, "left_semi").join(rows.select(*keys), keys, "left_anti")
    # Written aside first: the files it is read from are about to be replaced.
    merged = stored(kept.unionByName(rows), "replaced")
    merged.repartitionByRange(partition, *keys).write.partitionBy(partition).mode("overwrite") \
          .option("partitionOverwriteMode", "dynamic").parquet(path)
