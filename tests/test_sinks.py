"""Writers deliver the payloads and are safe to replay."""

import glob
import json
import os
import sqlite3
import uuid

from pyspark.sql import functions as F

from streamlens.plans import ingest_jobs, sink_jobs
from streamlens.sinks import payloads, writers
from streamlens.sources.tables import READINGS
from tests.conftest import data_dir


class SqliteHash:
    """A made-up key-value hash client for the test, stored in SQLite."""

    def __init__(self, path):
        self.path = path

    def __call__(self):
        self.conn = sqlite3.connect(self.path, timeout=30)
        self.conn.execute("CREATE TABLE IF NOT EXISTS h (name TEXT, key TEXT, value TEXT, PRIMARY KEY (name, key))")
        return self

    def hget(self, name, key):
        row = self.conn.execute("SELECT value FROM h WHERE name = ? AND key = ?", (name, key)).fetchone()
        return row[0] if row else None

    def hset(self, name, key, value):
        self.conn.execute("INSERT OR REPLACE INTO h VALUES (?, ?, ?)", (name, key, value))
        self.conn.commit()

    def close(self):
        self.conn.close()


def readings_frame(spark):
    rows = [(1, "a", 10, 1.5), (2, "b", 11, 2.0), (3, "a", 12, 30.0), (4, "a", 13, float("nan")), (5, "c", 14, None)]
    return spark.createDataFrame([(*r, None) for r in rows], READINGS)


def test_hash_writer_keeps_latest_and_survives_replay(spark, tmp_path):
    path = str(tmp_path / "hash.db")
    latest = payloads.latest_per_key(readings_frame(spark))
    entries = payloads.hash_entries(latest)
    writers.write_hash(entries, SqliteHash(path))
    older = entries.withColumn("value", F.lit("0.0")).withColumn("seq", F.col("seq") - 10)
    writers.write_hash(older, SqliteHash(path))
    conn = sqlite3.connect(path)
    got = dict(conn.execute("SELECT key, value FROM h WHERE name = 'sensor_temp'").fetchall())
    assert got == {"a": "30.0", "b": "2.0"}


def test_jdbc_upsert(spark, tmp_path):
    path = str(tmp_path / "target.db")
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE sensor_temp (id TEXT PRIMARY KEY, temp REAL, seq INTEGER)")
    conn.executemany("INSERT INTO sensor_temp (id, temp) VALUES (?, ?)", [("a", 0.0), ("z", None)])
    conn.commit()
    latest = payloads.latest_per_key(readings_frame(spark))
    older = latest.selectExpr("id", "-1D AS temperature", "seq - 10 AS seq")
    for batch in (latest, latest, older):
        writers.upsert_jdbc(batch, lambda: sqlite3.connect(path, timeout=30))
    got = dict(conn.execute("SELECT id, temp FROM sensor_temp").fetchall())
    assert got == {"a": 30.0, "b": 2.0, "z": None}


def test_document_writer(spark, tmp_path):
    out = str(tmp_path)

    def send(lines):
        with open(os.path.join(out, uuid.uuid4().hex + ".ndjson"), "w") as f:
            f.write("\n".join(lines) + "\n")

    docs = payloads.search_documents(readings_frame(spark))
    writers.write_documents(docs, send, batch_size=2)
    lines = [ln for p in glob.glob(os.path.join(out, "*.ndjson")) for ln in open(p).read().splitlines()]
    actions = [json.loads(x) for x in lines[0::2]]
    sources = [json.loads(x) for x in lines[1::2]]
    assert sorted(a["index"]["_id"] for a in actions) == ["1", "2", "3", "4"]
    assert {"id": "a", "temp": "NaN", "ts": "13"} in sources


def test_csv_export_round_trip(spark):
    base = data_dir("sf0.01")
    written = sink_jobs.csv_table_export(spark, base)
    expected = ingest_jobs.ingest_sensor_lines(spark, base).where("id = 'sensor_1'")
    got = sorted((r.id, r.temp) for r in written.collect())
    assert got == sorted((r.id, r.temperature) for r in expected.collect())
    assert all(r.line == f"sensor_1,{r.line.split(',')[1]}" for r in written.collect())


def test_upserted_table_keeps_untouched_rows(spark):
    base = data_dir("sf0.01")
    out = {r.id: r.temp for r in sink_jobs.upsert_latest_temp(spark, base).collect()}
    current = {r.id: r.temp for r in spark.read.parquet(os.path.join(base, "sensor_temp.parquet")).collect()}
    latest = {r.id: r.temperature for r in payloads.latest_per_key(
        spark.read.parquet(os.path.join(base, "readings.parquet"))).collect()}
    assert set(out) == set(current) | set(latest)
    for k, v in out.items():
        assert v == (latest[k] if k in latest else current[k])
