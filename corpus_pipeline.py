"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result as Parquet and reads it back, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import byte_bpe, decontaminate, language_id, secrets, simhash
from streamlens.llm.components import stored
from streamlens.llm.tables import corpus_table, documents

#: Texts whose windows agree less than this on any one language are in none.
LEAST_CONFIDENCE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter or without a clear language; fill in missing ``lang`` values."""
    found = docs.withColumn("__found", language_id.predict(language_id.train(docs)))
    kept = found.where((F.col("__found.lang_pred") != language_id.UNKNOWN) & (F.col("__found.score") >= LEAST_CONFIDENCE))
    return kept.withColumn("lang", F.coalesce("lang", "__found.lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id count as one; rows with a null id stay as they are.
    """
    groups = simhash.near_duplicates(docs, shingle=4, limit=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = corpus_table(spark, sf_dir, "benchmark")
    kind, kept = benchmark.schema["item_id"].dataType.simpleString(), docs
    for index in decontaminate.build_index(docs, benchmark):
        kept = kept.where(F.size(decontaminate.leaked_items(index, kind)) == 0)
    return kept


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring ``n_chars`` up to date."""
    found = secrets.find_secrets(docs, into="__secrets").withColumn("text", secrets.redacted(secrets="__secrets"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return docs.withColumn("__encoded", byte_bpe.encode(docs, byte_bpe.rank_file())) \
               .select("doc_id", "lang", "source", "__encoded.n_tokens", "__encoded.ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
