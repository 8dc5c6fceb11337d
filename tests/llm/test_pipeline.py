"""The corpus pipeline on a small corpus made up here: each stage drops or changes what it should, and no more."""

import random

import pytest

import corpus_pipeline
from streamlens.llm import byte_bpe

LETTERS = {"aa": "abcdefgh", "bb": "мноптуик"}


def prose(n, seed, letters):
    own = random.Random(seed)
    return " ".join("".join(own.choices(letters, k=own.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: (prose(60, i, LETTERS[lang]), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]}
    item = prose(30, 999, LETTERS["aa"])
    # Copies, a leaked benchmark item, a credential made up for the test, and texts without a language.
    texts |= {200: texts[3], 201: (texts[5][0] + ".", None), 202: (prose(40, 7777, LETTERS["aa"]) + " " + item, "aa"),
              203: (prose(60, 8888, LETTERS["aa"]) + " token=abcdef123456", "aa"), 204: (None, "aa"), 205: ("12 34 !!", "bb")}
    rows = [(i, t, lang, "web", len(t or "")) for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
         .write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, {i: t for i, (t, _) in texts.items()}


def test_each_stage_keeps_clean_documents_and_runs_again(spark, corpus):
    base, texts = corpus
    with open(byte_bpe.rank_file(), "rb") as f:
        bpe = byte_bpe.ByteBpe(byte_bpe.load_ranks(f.read()))
    want = {i: t for i, t in texts.items() if i not in (200, 201, 202, 204, 205)}
    want[203] = want[203].replace("token=abcdef123456", "[SECRET]")
    for _ in range(2):  # in one session, whose Python workers are used again
        rows = corpus_pipeline.run(spark, base).collect()
        assert len(rows) == len(want)
        assert {r.doc_id: bpe.decode(bytes(r.ids)).decode() for r in rows} == want


def test_stages_without_documents(spark, corpus):
    base, _ = corpus
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0
