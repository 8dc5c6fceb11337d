"""Audit of landed files: how many lines parse, and which file repeats an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.parse import parse_reading


def content_digest(line_no: str = "line_no", value: str = "value") -> Column:
    """Digest of a file's numbered lines that does not depend on the order in which they are read.

    Two sums of 64-bit line hashes with different seeds.  Sums merge, so a file's lines
    are never gathered in one place.
    """
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), F.col(line_no), F.col(value)).cast("decimal(20,0)"))

    return F.struct(total(1).alias("first"), total(2).alias("second"), F.count("*").alias("lines"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: landing time, lines, parsed and rejected lines, and the first file with the same lines.

    Files are ordered by landing time, then name.  ``copy_of`` is null for a file
    that repeats none before it.
    """
    parsed = F.count_if(parse_reading(F.col("value"))["ok"])
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("lines"), parsed.alias("parsed"),
        content_digest().alias("content"))
    # Many files may have the same few lines: the first of them is found by a mergeable minimum.
    originals = files.groupBy("content").agg(F.min(F.struct("landed_at", "file_name")).alias("original"))
    original = F.col("original.file_name")
    return files.join(originals, "content").select(
        "file_name", "landed_at", "lines", "parsed", (F.col("lines") - F.col("parsed")).alias("rejected"),
        F.when(original != F.col("file_name"), original).alias("copy_of"))
