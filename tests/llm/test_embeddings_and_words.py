"""Whitening, top-k search and spelling variants, compared with plain versions on rows made up here."""

import random
from zlib import crc32

import numpy as np
import pytest

from pyspark.sql import functions as F
from streamlens.llm import bidiagonal, spelling, top_k, whitening

RNG = np.random.default_rng(5)
VECTORS = "vec_id bigint, embedding array<float>, label int, n string, word string, id string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, None, "x", "y", "z") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def embedded():
    """Ordinary vectors, a third of them one and the same, a repeated row, and unusable ones."""
    rows = [(i, [float(x) for x in np.round(RNG.normal(size=6), 3)]) for i in range(240)]
    rows += [(i, [0.5, -0.25, 0.0, 1.0, 0.125, 0.75]) for i in range(240, 360)] + [(7, rows[7][1])]
    return rows + [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (500, [float("nan")] * 6), (403, [float("inf")] * 6)]


def usable(rows):
    return [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]


@pytest.mark.parametrize("k, block, segments", [(10, 8192, 2), (10, 3, 3), (400, 8192, 1)])
def test_search_equals_all_products(spark, embedded, monkeypatch, k, block, segments):
    monkeypatch.setattr(top_k, "BLOCK", block)
    df = vectors(spark, embedded)
    got = top_k.highest_products(df, df.where("vec_id % 50 = 0"), k=k, segments=segments).collect()
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int)) for i, v in usable(embedded)]
    want = set()
    for q, x in rows:
        if q % 50 == 0:
            best = sorted((-int(x @ y), i) for i, y in rows if i != q)[:k]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_with_large_numbers_short_vectors_and_no_rows(spark):
    big = vectors(spark, [(0, [2.0 ** 20, 1.0]), (1, [2.0 ** 20, 3.0]), (2, [2.0 ** 20]), (3, []), (None, [1.0, 1.0])])
    got = top_k.highest_products(big, big.where("vec_id = 0"), k=5).collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2 ** 60 + 3 * 2 ** 20), (2, 2 ** 60), (3, 0)]
    assert top_k.highest_products(big, big.limit(0)).count() == top_k.highest_products(big.limit(0), big).count() == 0


def test_singular_values_and_vectors():
    def turn(n):
        return np.linalg.qr(RNG.normal(size=(n, n)))[0]

    for matrix in (RNG.normal(size=(40, 40)), turn(30) * 2.0, turn(24) @ np.diag([5.0] * 8 + [3.0] * 8 + [0.1] * 8) @ turn(24),
                   RNG.normal(size=(20, 3)) @ RNG.normal(size=(3, 20)), np.diag([3.0, 0, 1, 0]), np.array([[2.0]])):
        squares, found, whole = bidiagonal.right_singular(matrix, 12)
        want = np.linalg.svd(matrix, compute_uv=False) ** 2
        k = len(squares)
        assert k == min(12, (want > 1e-20 * want[0]).sum())
        assert np.allclose(squares, want[:k], rtol=1e-12) and np.isclose(whole, want.sum())
        assert np.abs(found.T @ found - np.eye(k)).max() < 1e-8
        assert np.abs(matrix.T @ matrix @ found - found * squares).max() < 1e-8 * want[0]
    assert bidiagonal.right_singular(np.zeros((3, 3)), 2)[0].size == 0


def test_whitened_rows_equal_an_eigen_decomposition(spark, embedded):
    rows = [(i, [int(x * 64) + 1_000_000 for x in v]) for i, v in usable(embedded)] + [(900, None)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "id bigint, x array<bigint>, n double")
    got = whitening.whiten(df, "id", "x", components=4).orderBy("id", "component").collect()
    assert len(got) == 4 * (len(rows) - 1)
    got = list({(r.id, r.component): r for r in got}.values())  # one row is repeated
    x = np.array([v for _, v in sorted(dict(rows[:-1]).items())])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    want = (n * x - total) / n @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert len(found) == len(x)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert [r.deviation for r in got[::4]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum())


def test_whitening_without_variance(spark):
    schema = "id bigint, x array<bigint>"
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), "id", "x").count() == 0
    # One direction only; the short vector counts as (5, 0).
    got = whitening.whiten(spark.createDataFrame([(1, [3, 0]), (2, [5])], schema), "id", "x").orderBy("id").collect()
    assert [(r.id, r.component, r.deviation, round(abs(r.whitened), 9)) for r in got] == [(1, 1, 4, 1.0), (2, 1, 4, 1.0)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark):
    own = random.Random(3)
    counts = {"".join(own.choices("aabñ", k=own.randint(7, 9))): own.choice([2, 3, 40, 500, 6000]) for _ in range(500)}
    counts |= {"x" * 5000: 2, "x" * 5001: 30}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a in counts:
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 10 * counts[a] else None
    assert len(got) == len(counts) and any(form[f] for f in form.values() if f)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert tuple(r) == (r.word, form[r.word], root, counts[r.word], len(near[r.word]), counts.get(form[r.word]))


def test_words_are_counted_with_and_without_a_lost_letter(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = [None, "", "Straßen STRASSEN strassen, short ÉCOLIERS écoliers", "strassen" * 2000, "strassen ÉCOLIERS 12abcdefgh"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts * 9)] + [(None, "strassen", 1)], "doc_id bigint, text string, n int")
    words = [(i, w) for i, t in enumerate(texts * 9) for w in
             {2: ["straßen", "strassen", "strassen", "ÉcolierS".lower().replace("é", "É"), "écoliers"], 3: ["strassen" * 2000],
              4: ["strassen", "École".replace("cole", "coliers"), "abcdefgh"]}.get(i % 5, [])] + [("", "strassen")]
    for every in (None, 3):
        want = {}
        for i, w in words:
            h = crc32(f"{i}:{w}".encode())
            if every and h % every == 0:
                w = w[:h % len(w)] + w[h % len(w) + 1:]
            if len(w) >= 7:
                want[w] = want.get(w, 0) + 1
        assert dict(spelling.word_counts(docs, drop_letter=every).collect()) == want
    assert spelling.variants(spelling.word_counts(docs.where(F.lit(False)))).count() == 0
