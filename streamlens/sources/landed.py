"""Landed text files read line by line, each line with its file's name and its number there.

Spark cuts large files into blocks that tasks read on their own, so a task does not know
how many lines came before its block.  The lines of every block are counted first; a
line's number is the sum over the file's earlier blocks plus its place in its own block.
No file has to fit in one task, and the text itself is not shuffled.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from streamlens.session import stored
from streamlens.streaming.batches import run_to_end, write_batch

LINES = "file_name string, line_no bigint, value string"


def _lines(reader, folder: str) -> DataFrame:
    """Every line below ``folder``, at any depth, with the file and block that it was read from.

    Only a line feed ends a line; everything else stays as written.
    """
    text = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return text.select(_name_below(folder).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")


def _name_below(folder: str) -> Column:
    """A file's path below ``folder``; Spark gives whole paths, with special characters escaped."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    top = urlparse(folder).path.rstrip("/") + "/" if "://" in folder else folder.rstrip("/") + "/"
    return F.substr(path, F.locate(top, path) + F.lit(len(top)))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` (from 1 in each file) and ``value`` of lines with their ``block``."""
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    # One row for each block.  Written first, so that Spark knows its size when it picks the join.
    starts = stored(blocks.select("file_name", "block", shift.alias("shift")), "line_starts")
    return placed.join(starts, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "value")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files below ``folder``, as a table."""
    return number_lines(_lines(spark.read, folder))


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """The same lines as a stream: a file that lands later adds its lines once.

    A file always belongs to one micro-batch as a whole, so ``number_lines`` can be
    applied to each batch.  ``options`` go to Spark's file source, such as
    ``maxFilesPerTrigger`` for the size of a batch.
    """
    reader: DataStreamReader = spark.readStream.options(**options)
    return _lines(reader, folder)


def land_lines(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Number the lines of a ``stream_lines`` stream and add them to the table at ``out``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(df), out, batch_id)

    run_to_end(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
               .queryName("land_lines").trigger(availableNow=True).start())
