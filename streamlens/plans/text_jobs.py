"""Jobs over the text lines table: tokens, word counts, frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import words
from streamlens.sources.tables import text_lines


def tokenize_words(spark: SparkSession, base: str) -> DataFrame:
    return words.tokenize(text_lines(spark, base))


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.word_count(text_lines(spark, base))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Table form of the streaming running count: the same rows after the whole input."""
    return words.running_word_count(text_lines(spark, base))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    return words.frequent_words(text_lines(spark, base), 0.001, 0.0001)


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    return words.distinct_words_per_file(text_lines(spark, base))
