"""Approximate summaries stay within their stated errors against exact answers."""

import pytest

from streamlens.plans import sensor_jobs, text_jobs
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_distinct_sensors_per_hour(spark, base):
    exact = dict(duck(base).sql(
        "SELECT make_timestamp((timestamp - timestamp % 3600) * 1000000) AS h, count(DISTINCT id) "
        "FROM readings WHERE timestamp IS NOT NULL GROUP BY 1").fetchall())
    got = {r.window_start: r.approx_sensors for r in sensor_jobs.approx_distinct_sensors_per_hour(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_distinct_words_per_file(spark, base):
    exact = {r.file_name: len({w for line in r.lines for w in split_words(line)})
             for r in spark.read.parquet(f"{base}/text_lines.parquet").groupBy("file_name").agg(
                 {"value": "collect_list"}).withColumnRenamed("collect_list(value)", "lines").collect()}
    exact = {k: v for k, v in exact.items() if v > 0}
    got = {r.file_name: r.approx_words for r in text_jobs.approx_distinct_words(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def split_words(line):
    """Java-style split at single spaces, trailing empties dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_frequent_words(spark, base):
    counts = {}
    for r in spark.read.parquet(f"{base}/text_lines.parquet").select("value").collect():
        for w in split_words(r.value):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in text_jobs.approx_top_words(spark, base).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0009 * total:
            assert w not in got
    for w, a in got.items():
        assert counts[w] - 0.0001 * total <= a <= counts[w]


def test_quantiles_rank_error(spark, base):
    values = {}
    con = duck(base)
    rows = con.sql("SELECT id, temperature FROM (SELECT DISTINCT seq, id, temperature FROM readings "
                   "WHERE temperature IS NOT NULL AND NOT isnan(temperature))").fetchall()
    for i, t in rows:
        values.setdefault(i, []).append(t)
    for r in sensor_jobs.approx_temperature_quantiles(spark, base).collect():
        v = values[r.id]
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            assert est in v
            assert sum(x < est for x in v) <= (q + 0.01) * n
            assert sum(x <= est for x in v) >= (q - 0.01) * n
