"""Jobs over the text corpus: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import (byte_bpe, decontaminate, language_id, repeated_text, secrets, simhash, spelling, top_k, toxicity,
                            url_filter, whitening)
from streamlens.llm.tables import corpus_table, documents


def hash_fold(key: str, folds: int) -> Column:
    """A row's fold for held-out tests: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = documents(spark, base).select("doc_id", "text")
    result = byte_bpe.encode_digest(docs, byte_bpe.rank_file())
    return docs.select("doc_id", result.alias("r")).select("doc_id", "r.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = documents(spark, base).select("doc_id", "text", "lang")
    held_out = hash_fold("doc_id", 5) == 0
    net = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.predict(net).alias("r")) \
               .select("doc_id", "held_out", "r.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: four-word shingles, four bits."""
    found = simhash.near_duplicates(documents(spark, base), shingle=4, limit=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of its words that follow in order."""
    docs, benchmark = documents(spark, base).select("doc_id", "text"), corpus_table(spark, base, "benchmark")
    found = None
    for index in decontaminate.build_index(docs, benchmark):
        items = decontaminate.leaked_items(index, benchmark.schema["item_id"].dataType.simpleString())
        part = docs.select("doc_id", items.alias("items")).select("doc_id", F.inline("items"))
        found = part if found is None else found.union(part)
    if found is None:
        return docs.limit(0).selectExpr("doc_id", "cast(null as bigint) item_id", "0D share", "0L word_offset")
    return found


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, and each one's kind and place."""
    found = secrets.find_secrets(documents(spark, base).select("doc_id", "text"))
    kinds = [r.kind for r in secrets.RULES if r.base]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*names: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*names))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge(corpus_table(spark, base, "pages").select("page_id", "url")).drop("url")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from training."""
    docs = documents(spark, base).select("doc_id", "text")
    held_out = hash_fold("doc_id", 3) == 1
    labels = corpus_table(spark, base, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model).alias("score")) \
               .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are gone."""
    docs = documents(spark, base).select("doc_id", "text")
    return repeated_text.without_repeats(docs, length=400, digest=True).drop("text")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding along the 16 directions of largest variance, each scaled to variance one.

    Entries count in steps of 1/64.
    """
    rows = corpus_table(spark, base, "embeddings").where(top_k.is_usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    return whitening.whiten(rows.select("vec_id", steps.alias("steps")), "vec_id", "steps", components=16)


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Words of seven letters or more that occur at least twice, each with its usual form.

    One word in 31 loses a letter first, so that the corpus holds misspelled words.
    """
    words = spelling.word_counts(documents(spark, base), least=7, drop_letter=31)
    return spelling.variants(words.where("n >= 2"), times=10)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten embeddings with the highest inner product with every hundredth one."""
    rows = corpus_table(spark, base, "embeddings")
    return top_k.highest_products(rows, rows.where("vec_id % 100 = 0"), k=10, scale=1024)
