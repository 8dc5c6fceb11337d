"""Word tokens, word counts and frequent words over text lines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import java_split
from streamlens.operators import ordered


def tokens(lines: DataFrame, text: str = "value", separator: str = " ",
           keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Lines split at every single ``separator`` (a space by default; tabs are
    part of words), Java-style: trailing empty pieces are dropped, an empty
    line is one empty word, a line of separators has none.
    """
    return lines.select(*keep, F.posexplode(java_split(text, separator)).alias("pos", "word"))


def tokenize(lines: DataFrame) -> DataFrame:
    return tokens(lines).select("line_id", "pos", "word", F.lit(1).cast("long").alias("n"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct word (the empty word included)."""
    return tokens(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, blocks: int | None = None) -> DataFrame:
    """Per occurrence, the number of occurrences of that word so far.

    Occurrences are ordered by ``(line_id, pos)``; common words are split
    into line blocks so no task holds all occurrences of one word.
    """
    toks = tokens(lines)
    df, o = ordered.prepare(toks, ["word"], ["line_id", "pos"], block_on="line_id",
                            blocks=blocks, unique=None)
    return ordered.with_row_number(df, o, "count").select("line_id", "pos", "word", "count")


def distinct_words_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per file (HyperLogLog++, relative SD ``rsd``)."""
    toks = tokens(lines, keep=("file_name",))
    return toks.groupBy("file_name").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"))


def _local_heavy_words(error: float):
    """Per partition: counts of words above ``error`` times the partition's words.

    Lossy-counting merge: a word's summed count is at most its true count and
    at least the true count minus ``error`` times all words.  A row with a
    null word carries the partition's word total.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        total = 0
        for batch in batches:
            vc = batch["word"].value_counts(sort=False)
            total += int(vc.sum())
            for word, c in vc.items():
                counts[word] = counts.get(word, 0) + int(c)
        floor = error * total
        kept = [(w, c) for w, c in counts.items() if c > floor]
        out = pd.DataFrame(kept, columns=["word", "cnt"])
        out = pd.concat([out, pd.DataFrame({"word": [None], "cnt": [total]})], ignore_index=True)
        yield out.astype({"cnt": "int64"})
    return run


def frequent_words(lines: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words occurring at least ``support`` of all words, with approximate counts.

    Each partition keeps only words above ``error`` of its own words before
    the shuffle, so at most ``1/error`` words per partition travel.  Every
    word with true count at least ``support * W`` is reported; none below
    ``(support - error) * W``; counts are low by at most ``error * W``.
    """
    from streamlens.session import ship_package
    ship_package(lines.sparkSession)
    words = tokens(lines, keep=()).select("word")
    local = words.mapInPandas(_local_heavy_words(error), "word string, cnt long")
    merged = local.groupBy("word").agg(F.sum("cnt").alias("approx_count"))
    total = merged.where(F.col("word").isNull()).select(F.col("approx_count").alias("_w"))
    return merged.where(F.col("word").isNotNull()).crossJoin(F.broadcast(total)).where(
        F.col("approx_count") >= F.lit(support - error) * F.col("_w")).select("word", "approx_count")
