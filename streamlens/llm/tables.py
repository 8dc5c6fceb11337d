"""Reading the text corpus tables, and their texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored corpus table below ``base``; Spark prunes unused columns at the scan."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def documents(spark: SparkSession, base: str) -> DataFrame:
    return corpus_table(spark, base, "documents")


def text_blocks(texts: pa.Array, size: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters; nulls become empty."""
    block, held = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block
